"""Star schema: the delivery fact and the time, consignee, vehicle, driver and route dimensions.

Dimensions are aggregates of the fact joined back to the catalogues. Every
per-entity aggregate is a ``groupBy`` with partial (map-side) aggregation,
so an entity holding a large share of the deliveries (a wholesale
consignee, a busy vehicle) costs one partial row per input partition in
the shuffle, never a hot task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake import config
from fleetlake.functions.columns import date_key, safe_ratio, traffic_light, weekday0
from fleetlake.operators import cleaning, features


def _late_pct(col="retraso_min"):
    return 100.0 * F.avg((F.col(col) > config.LATE_THRESHOLD_MIN).cast("double"))


def principal_address(addresses) -> F.Column:
    """First address flagged principal, else the first address; null for none."""
    arr = F.coalesce(addresses, F.array())
    flagged = F.filter(arr, lambda a: F.coalesce(a["principal"], F.lit(False)))
    return F.coalesce(F.try_element_at(flagged, F.lit(1)), F.try_element_at(arr, F.lit(1)))


def dim_time(kept: DataFrame) -> DataFrame:
    """One row per distinct UTC date of ``fecha`` with Spanish calendar attributes."""
    months = F.array(*[F.lit(m) for m in config.MONTH_NAMES])
    days = F.array(*[F.lit(d) for d in config.DAY_NAMES])
    d = kept.select(F.to_date("fecha").alias("fecha")).distinct()
    return d.select(
        date_key("fecha").alias("_id"), "fecha",
        F.year("fecha").alias("anio"), F.month("fecha").alias("mes"),
        F.element_at(months, F.month("fecha")).alias("nombre_mes"),
        F.dayofmonth("fecha").alias("dia"), weekday0("fecha").alias("dia_semana"),
        F.element_at(days, weekday0("fecha") + 1).alias("nombre_dia"),
        (weekday0("fecha") >= 5).cast("int").alias("es_fin_semana"),
        F.quarter("fecha").alias("trimestre"), F.weekofyear("fecha").alias("semana_anio"))


def ok_profile(ok: DataFrame, key: str) -> DataFrame:
    """Per ``key`` over OK deliveries: count, mean delay, late share, distinct trips, on-time count."""
    return ok.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias("entregas"),
        F.avg("retraso_min").alias("retraso_medio_min"),
        F.max("retraso_min").alias("retraso_maximo_min"),
        _late_pct().alias("pct_entregas_retrasadas"),
        F.count_if(F.col("retraso_min") <= config.LATE_THRESHOLD_MIN).alias("a_tiempo"),
        F.countDistinct("viaje_id").alias("viajes"))


def dim_consignee(consignees: DataFrame, clean: DataFrame, routes: DataFrame) -> DataFrame:
    """Consignee attributes, principal municipality, modal zone of its deliveries and OK profile."""
    zones = (clean.join(routes.select(F.col("_id").alias("ruta_id"), "zona"), on="ruta_id", how="inner")
                  .where(F.col("zona").isNotNull())
                  .groupBy("cliente_id", "zona").agg(F.count(F.lit(1)).alias("_n")))
    modal = (zones.groupBy("cliente_id")
                  .agg(F.min_by("zona", F.struct(-F.col("_n"), F.col("zona"))).alias("zona")))
    ok = clean.where(F.col("calidad_dato") == cleaning.OK)
    prof = ok_profile(ok, "cliente_id").select("cliente_id", "entregas", "retraso_medio_min",
                                               "pct_entregas_retrasadas")
    base = consignees.select("_id", "codigo_cliente", "nombre", "tipo_cliente", "origen_dato",
                             principal_address(F.col("direcciones"))["municipio"].alias("municipio"))
    return (base.join(modal, base["_id"] == modal["cliente_id"], "left").drop("cliente_id")
                .join(prof, base["_id"] == prof["cliente_id"], "left").drop("cliente_id"))


def vehicle_metrics(vehicles: DataFrame, trips: DataFrame, fuel: DataFrame, orders: DataFrame) -> DataFrame:
    """Distance, trips, fuel, maintenance and cost ratios per vehicles row (unrounded)."""
    tr = (trips.where((F.col("estatus") == "FINALIZADO") & F.col("odometro_inicial_km").isNotNull()
                      & F.col("odometro_final_km").isNotNull()
                      & (F.col("odometro_final_km") > F.col("odometro_inicial_km")))
               .groupBy("vehiculo_id")
               .agg(F.sum(F.col("odometro_final_km") - F.col("odometro_inicial_km")).alias("km_recorridos"),
                    F.count(F.lit(1)).alias("n_viajes")))
    fl = fuel.groupBy("vehiculo_id").agg(
        F.sum("litros").alias("litros"),
        F.sum(F.col("litros") * F.col("precio_por_litro")).alias("costo_combustible"),
        F.count(F.lit(1)).alias("n_cargas"))
    mt = (orders.where(F.col("estatus") == "REALIZADO").groupBy("vehiculo_id")
                .agg(F.count(F.lit(1)).alias("n_mantenimientos"), F.sum("costo").alias("costo_mantenimiento")))
    v = vehicles.select("_id", "codigo_vehiculo", "placa", "tipo_vehiculo", "anio", "rendimiento_nominal_km_l",
                        "estado_operativo", "origen_dato")
    df = v
    for part in (tr, fl, mt):
        df = df.join(part, df["_id"] == part["vehiculo_id"], "left").drop("vehiculo_id")
    total = F.coalesce(F.col("costo_combustible"), F.lit(0.0)) + F.coalesce(F.col("costo_mantenimiento"), F.lit(0.0))
    return (df.withColumn("antiguedad_anios",
                          F.greatest(F.lit(config.VEHICLE_AGE_REFERENCE_YEAR) - F.col("anio"), F.lit(0)).cast("int"))
              .withColumn("rendimiento_real_km_l", safe_ratio("km_recorridos", "litros"))
              .withColumn("costo_combustible_por_km", safe_ratio("costo_combustible", "km_recorridos"))
              .withColumn("costo_total_operacion", total)
              .withColumn("costo_total_por_km", safe_ratio("costo_total_operacion", "km_recorridos")))


DIM_VEHICLE_COLUMNS = ["_id", "codigo_vehiculo", "km_recorridos", "n_viajes", "litros", "costo_combustible",
                       "n_cargas", "n_mantenimientos", "costo_mantenimiento", "antiguedad_anios",
                       "rendimiento_real_km_l", "costo_combustible_por_km", "costo_total_operacion",
                       "costo_total_por_km"]


def dim_driver(drivers: DataFrame, ok: DataFrame) -> DataFrame:
    """Per drivers row: measurable deliveries, on-time, mean delay, trips and ratios (unrounded)."""
    prof = ok_profile(ok, "operador_id").select(
        "operador_id", F.col("entregas").alias("entregas_medibles"), "a_tiempo", "retraso_medio_min", "viajes")
    df = drivers.select("_id", "codigo_operador", "nombre_completo", "estado", "origen_dato").join(
        prof, F.col("_id") == prof["operador_id"], "left").drop("operador_id")
    return (df.withColumn("porcentaje_entregas_a_tiempo", safe_ratio(100.0 * F.col("a_tiempo"), "entregas_medibles"))
              .withColumn("entregas_por_viaje", safe_ratio("entregas_medibles", "viajes")))


def dim_route(routes: DataFrame, ok: DataFrame, trips: DataFrame, incidents: DataFrame) -> DataFrame:
    """Stop totals plus the OK-delivery profile, incidents per delivery's trip and departure delay."""
    ipt = features.incidents_per_trip(incidents)
    dep = trips.select(F.col("_id").alias("viaje_id"),
                       ((F.unix_micros("hora_salida_real") - F.unix_micros("hora_salida_programada"))
                        / 60_000_000.0).alias("_dep"))
    enriched = (ok.select("ruta_id", "viaje_id", "retraso_min")
                  .join(ipt, on="viaje_id", how="left")
                  .join(dep, on="viaje_id", how="left"))
    prof = enriched.where(F.col("ruta_id").isNotNull()).groupBy("ruta_id").agg(
        F.count(F.lit(1)).alias("entregas"), F.countDistinct("viaje_id").alias("viajes"),
        F.avg("retraso_min").alias("retraso_medio_min"), F.max("retraso_min").alias("retraso_maximo_min"),
        _late_pct().alias("pct_entregas_retrasadas"),
        F.avg(F.coalesce(F.col("incidentes_viaje"), F.lit(0))).alias("incidentes_por_viaje"),
        F.avg("_dep").alias("retraso_salida_medio_min"))
    r = features.route_totals(routes).select("_id", "codigo_ruta", "zona", "numero_paradas", "distancia_total_km",
                                             "tiempo_estimado_total_min", "velocidad_efectiva_kmh", "origen_dato")
    return r.join(prof, r["_id"] == prof["ruta_id"], "left").drop("ruta_id")


DIM_ROUTE_COLUMNS = ["_id", "codigo_ruta", "zona", "numero_paradas", "distancia_total_km",
                     "tiempo_estimado_total_min", "entregas", "viajes", "retraso_medio_min", "retraso_maximo_min",
                     "pct_entregas_retrasadas", "incidentes_por_viaje", "retraso_salida_medio_min"]


def build_fact(clean: DataFrame, routes, vehicles, drivers, consignees, trips, incidents, fuel, orders) -> DataFrame:
    """The delivery fact: one row per cleaned delivery with features, targets and measures.

    Catalogues and trips are unique on ``_id``. Incident minutes are computed
    for the deliveries that list incidents, a small part; all others have 0.
    Whole rows are shuffled twice at most besides the catalogues: by trip, and
    by vehicle and day.
    """
    from fleetlake.plans.features import vehicle_fuel_ratios

    listed = F.coalesce(F.size("incidentes_ids") > 0, F.lit(False))
    troubled = clean.where(listed)
    troubled = troubled.join(features.incident_minutes_per_delivery(troubled, incidents), "_id", "left")
    df = clean.where(~listed).withColumn("minutos_perdidos_incidentes", F.lit(0.0)).unionByName(troubled)
    df = features.context_features(features.time_features(df), routes, vehicles, drivers, consignees, trips, incidents)
    # Next to the other join by trip, so that rows stay where they are.
    df = df.join(trips.select(F.col("_id").alias("viaje_id"), "folio_viaje"), "viaje_id", "left")
    df = features.days_since_maintenance(df, orders, dated=clean, per_vehicle=vehicle_fuel_ratios(fuel))
    return (df.withColumn("numero_entregas", F.lit(1))
              .withColumn("entrega_completada", (F.col("estatus") == "ENTREGADA").cast("int"))
              .withColumn("porcentaje_desviacion", safe_ratio(100.0 * F.col("retraso_min"), "tiempo_estimado_min"))
              .withColumn("costo_combustible_asignado", F.col("_costo_km") * F.col("distancia_km"))
              .withColumn("minutos_perdidos_incidentes", F.coalesce("minutos_perdidos_incidentes", F.lit(0.0)))
              .withColumn("tiempo_real_min", F.col("tiempo_estimado_min") + F.col("retraso_min"))
              .withColumn("anio", F.year("fecha")).drop("_costo_km"))


def executive_kpis(clean: DataFrame, trips: DataFrame, fuel: DataFrame, vehicles: DataFrame,
                   incidents: DataFrame) -> DataFrame:
    """The ten executive KPIs as (clave, valor, unidad, semaforo) rows.

    Five one-row aggregates (deliveries, trips, fuel, per-vehicle fuel
    efficiency, catalogue counts) are cross-joined (one row each) and
    unpivoted with ``stack``.
    """
    ok = clean.where(F.col("calidad_dato") == cleaning.OK)
    d = clean.agg(F.count(F.lit(1)).alias("entregas_totales"))
    o = ok.agg((100.0 * F.avg((F.col("retraso_min") <= config.LATE_THRESHOLD_MIN).cast("double"))).alias("puntualidad"),
               F.avg("retraso_min").alias("retraso_medio"), F.median("retraso_min").alias("retraso_mediano"))
    fin = trips.where((F.col("estatus") == "FINALIZADO") & F.col("odometro_inicial_km").isNotNull()
                      & F.col("odometro_final_km").isNotNull())
    trip_km = fin.groupBy("vehiculo_id").agg(
        F.sum(F.col("odometro_final_km") - F.col("odometro_inicial_km")).alias("_km"))
    k = trip_km.agg(F.sum("_km").alias("km_totales"))
    f = fuel.agg(F.sum(F.col("litros") * F.col("precio_por_litro")).alias("costo_combustible"))
    litres = fuel.groupBy("vehiculo_id").agg(F.sum("litros").alias("_l"))
    # fleet efficiency uses the vehicle dimension's distance: positive trips only
    dim_km = (fin.where(F.col("odometro_final_km") > F.col("odometro_inicial_km")).groupBy("vehiculo_id")
                 .agg(F.sum(F.col("odometro_final_km") - F.col("odometro_inicial_km")).alias("_km")))
    per_vehicle = (vehicles.select(F.col("_id").alias("vehiculo_id"))
                   .join(dim_km, "vehiculo_id", "left").join(litres, "vehiculo_id", "left")
                   .select(safe_ratio("_km", "_l").alias("_r")))
    r = per_vehicle.agg(F.avg("_r").alias("rendimiento_flotilla"))
    m = vehicles.agg(F.count_if(F.col("estado_operativo") == "EN_MANTENIMIENTO").alias("vehiculos_mantenimiento"),
                     F.avg("rendimiento_nominal_km_l").alias("_nominal"))
    i = incidents.agg(F.count(F.lit(1)).alias("incidentes"))
    one = d.crossJoin(o).crossJoin(k).crossJoin(f).crossJoin(r).crossJoin(m).crossJoin(i)
    one = one.withColumn("costo_por_km", F.when(F.coalesce(F.col("km_totales"), F.lit(0.0)) == 0, F.lit(0.0))
                         .otherwise(F.col("costo_combustible") / F.col("km_totales")))
    stack = ", ".join(f"'{key}', CAST({key} AS DOUBLE), '{unit}'" for key, unit, *_ in config.EXECUTIVE_KPIS)
    long = one.selectExpr("_nominal", f"stack({len(config.EXECUTIVE_KPIS)}, {stack}) AS (clave, valor, unidad)")
    light = F.when((F.col("clave") == "rendimiento_flotilla") & F.col("_nominal").isNotNull(),
                   traffic_light("valor", F.col("_nominal"), True))
    for key, (goal, higher) in config.KPI_GOALS.items():
        light = light.when(F.col("clave") == key, traffic_light("valor", goal, higher))
    return long.select("clave", "valor", "unidad", light.otherwise("NEUTRO").alias("semaforo"))


def described_kpis(kpis: DataFrame) -> DataFrame:
    """KPI rows with their position, title and a Spanish sentence that states the value."""
    titles = F.create_map(*[F.lit(part) for key, _, title, _ in config.EXECUTIVE_KPIS for part in (key, title)])
    names = F.array(*[F.lit(key) for key, *_ in config.EXECUTIVE_KPIS])
    reading = F.lit(None).cast("string")
    for key, _, _, text in config.EXECUTIVE_KPIS:
        reading = F.when(F.col("clave") == key, F.format_string(text, "valor")).otherwise(reading)
    return kpis.select(F.array_position(names, F.col("clave")).cast("int").alias("orden"), "clave",
                       titles[F.col("clave")].alias("titulo"), "valor", "unidad", "semaforo", reading.alias("lectura"))


def traffic_light_tally(kpis: DataFrame) -> DataFrame:
    """Number of indicators per traffic light, those without any included."""
    counts = [F.struct(F.lit(light).alias("semaforo"), F.count_if(F.col("semaforo") == light).alias("indicadores"))
              for light in config.TRAFFIC_LIGHTS]
    return kpis.agg(F.array(*counts).alias("_all")).select(F.inline("_all"))
