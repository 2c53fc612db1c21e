"""Search pages, one-row profiles and histories over the operational tables."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake import config
from fleetlake.functions.columns import date_key, minutes_between, safe_ratio
from fleetlake.operators import cleaning, features

CATALOGUES = ("CLIENTES", "OPERADORES", "RUTAS", "VEHICULOS")


# ---------------------------------------------------------------- search

def page(matching: DataFrame, order: list[Column], skip: int = 0, limit: int = 50) -> DataFrame:
    """Rows skip+1 .. skip+limit in ``order`` with their position, and the number of all matching rows.

    Only the first skip+limit rows are sorted together; the total is a separate count.
    """
    if skip < 0 or limit < 1:
        raise ValueError("skip must be 0 or more and limit at least 1")
    first = matching.orderBy(*order).limit(skip + limit)
    position = F.row_number().over(Window.orderBy(*order)).cast("long")
    total = matching.agg(F.count(F.lit(1)).alias("total"))
    return first.withColumn("posicion", position).where(F.col("posicion") > skip).crossJoin(F.broadcast(total))


def folded(value: Column | str) -> Column:
    """Text for comparisons that ignore case and outer blanks."""
    return F.upper(F.trim(F.col(value) if isinstance(value, str) else value))


def _asked(parameter: str | None) -> bool:
    return parameter is not None and parameter.strip() != ""


def between_days(column: str, first: _dt.date | str | None, last: _dt.date | str | None) -> Column:
    """True from the start of the UTC day ``first`` to the end of ``last``; an open side does not filter.

    The column itself is compared, so the condition reaches the Parquet scan.
    """
    def midnight(day: _dt.date | str, later: int) -> Column:
        day = _dt.date.fromisoformat(day) if isinstance(day, str) else day
        start = _dt.datetime(day.year, day.month, day.day, tzinfo=_dt.timezone.utc)
        return F.lit(start + _dt.timedelta(days=later))

    inside = F.lit(True)
    if first is not None:
        inside = inside & (F.col(column) >= midnight(first, 0))
    if last is not None:
        inside = inside & (F.col(column) < midnight(last, 1))
    return inside


def catalogue_entries(consignees: DataFrame, drivers: DataFrame, routes: DataFrame, vehicles: DataFrame) -> DataFrame:
    """The four catalogues as one table of entries; an attribute that a catalogue lacks is null."""
    none = F.lit(None).cast("string")

    def entries(table: DataFrame, catalogo: str, codigo: str, nombre: Column, otro=none, estado=none, tipo=none,
                zona=none, municipios=None) -> DataFrame:
        return table.select(
            F.lit(catalogo).alias("catalogo"), "_id", F.col(codigo).alias("codigo"), nombre.alias("nombre"),
            otro.alias("otro"), estado.alias("estado"), tipo.alias("tipo"), zona.alias("zona"),
            (F.lit(None).cast("array<string>") if municipios is None else municipios).alias("municipios"), "activo")

    return (entries(consignees, "CLIENTES", "codigo_cliente", F.col("nombre"), tipo=F.col("tipo_cliente"),
                    municipios=F.col("direcciones.municipio"))
            .unionByName(entries(drivers, "OPERADORES", "codigo_operador", F.col("nombre_completo"),
                                 otro=F.col("licencia.numero"), estado=F.col("estado")))
            .unionByName(entries(routes, "RUTAS", "codigo_ruta", F.col("nombre"), zona=F.col("zona")))
            .unionByName(entries(vehicles, "VEHICULOS", "codigo_vehiculo", F.concat("marca", F.lit(" "), "modelo"),
                                 otro=F.col("placa"), estado=F.col("estado_operativo"), tipo=F.col("tipo_vehiculo"))))


def search_catalogues(entries: DataFrame, catalogo: str | None = None, texto: str | None = None,
                      estado: str | None = None, tipo: str | None = None, zona: str | None = None,
                      municipio: str | None = None, inactivos: bool = False) -> DataFrame:
    """Entries that match every parameter given; ``texto`` is a literal part of the code, name, licence or plate."""
    if _asked(catalogo) and catalogo.strip().upper() not in CATALOGUES:
        raise ValueError(f"catalogo must be one of {CATALOGUES}")
    found = entries if inactivos else entries.where(F.coalesce("activo", F.lit(True)))
    for column, value in (("catalogo", catalogo), ("estado", estado), ("tipo", tipo), ("zona", zona)):
        if _asked(value):
            found = found.where(folded(column) == folded(F.lit(value)))
    if _asked(texto):
        part = folded(F.lit(texto))
        found = found.where(F.exists(F.array("codigo", "nombre", "otro"),
                                     lambda value: F.coalesce(F.contains(folded(value), part), F.lit(False))))
    if _asked(municipio):
        found = found.where(F.exists("municipios", lambda value: folded(value) == folded(F.lit(municipio))))
    return found


def search_incidents(incidents: DataFrame, tipo: str | None = None, severidad: str | None = None,
                     viaje_id: str | None = None, solo_abiertos: bool | None = None, fecha_desde=None,
                     fecha_hasta=None) -> DataFrame:
    """Incidents that match every parameter given; types and severities outside their catalogue are rejected."""
    found = incidents.where(between_days("fecha_hora_inicio", fecha_desde, fecha_hasta))
    for column, value, allowed in (("tipo", tipo, config.INCIDENT_TYPES),
                                   ("severidad", severidad, config.INCIDENT_SEVERITIES)):
        if value is not None:
            if value.strip().upper() not in allowed:
                raise ValueError(f"{column} must be one of {allowed}")
            found = found.where(folded(column) == value.strip().upper())
    if viaje_id is not None:
        found = found.where(F.col("viaje_id") == viaje_id)
    if solo_abiertos is not None:
        found = found.where(F.col("fecha_hora_fin").isNull() == F.lit(solo_abiertos))
    return found


def search_fuel_loads(fuel: DataFrame, vehiculo_id: str | None = None, viaje_id: str | None = None,
                      estacion: str | None = None, fecha_desde=None, fecha_hasta=None) -> DataFrame:
    """Fuel loads that match every parameter given; a station is compared by its whole name."""
    found = fuel.where(between_days("fecha", fecha_desde, fecha_hasta))
    if vehiculo_id is not None:
        found = found.where(F.col("vehiculo_id") == vehiculo_id)
    if viaje_id is not None:
        found = found.where(F.col("viaje_id") == viaje_id)
    if estacion is not None:
        found = found.where(folded("estacion") == folded(F.lit(estacion)))
    return found


# ---------------------------------------------------------------- profiles

def with_mean(df: DataFrame, value: str, name: str) -> DataFrame:
    """Add the mean of ``value`` over all rows that have one."""
    return df.crossJoin(F.broadcast(df.agg(F.avg(value).alias(name))))


def band_around_mean(difference: str, margin: float) -> Column:
    gap = F.col(difference)
    return (F.when(gap.isNull(), "SIN_DATOS").when(F.abs(gap) < margin, "EN_LA_MEDIA")
            .when(gap > 0, "SOBRE_LA_MEDIA").otherwise("BAJO_LA_MEDIA"))


def driver_profiles(dim_driver: DataFrame, trips: DataFrame) -> DataFrame:
    """Punctuality of every driver next to the mean of all, two points to each side counting as the mean."""
    driven = trips.groupBy("operador_id").agg(F.count(F.lit(1)).alias("_viajes"))
    df = with_mean(dim_driver, "porcentaje_entregas_a_tiempo", "promedio_flotilla")
    df = df.join(driven, df["_id"] == driven["operador_id"], "left")
    return df.withColumn("diferencia", F.col("porcentaje_entregas_a_tiempo") - F.col("promedio_flotilla")).select(
        "_id", "codigo_operador", "nombre_completo", "estado",
        F.coalesce("_viajes", F.lit(0)).alias("viajes_registrados"), "entregas_medibles", "retraso_medio_min",
        "porcentaje_entregas_a_tiempo", "promedio_flotilla", "diferencia",
        band_around_mean("diferencia", 2).alias("banda"))


def route_profiles(dim_route: DataFrame) -> DataFrame:
    """Figures of every route next to the mean delay of all, a minute to each side counting as the mean."""
    df = with_mean(dim_route, "retraso_medio_min", "retraso_flotilla_min")
    return df.withColumn("diferencia_min", F.col("retraso_medio_min") - F.col("retraso_flotilla_min")).select(
        "_id", "codigo_ruta", "zona", "numero_paradas", "distancia_total_km", "entregas", "retraso_medio_min",
        "pct_entregas_retrasadas", "incidentes_por_viaje", "retraso_flotilla_min", "diferencia_min",
        band_around_mean("diferencia_min", 1).alias("banda"))


def vehicle_profiles(vehicle_metrics: DataFrame) -> DataFrame:
    """Real fuel efficiency of every vehicle against its nominal value and the mean of the fleet."""
    df = with_mean(vehicle_metrics, "rendimiento_real_km_l", "rendimiento_flotilla_km_l")
    gap = F.col("desviacion_pct")
    return df.withColumn("desviacion_pct", safe_ratio(
        100.0 * (F.col("rendimiento_real_km_l") - F.col("rendimiento_nominal_km_l")), "rendimiento_nominal_km_l")).select(
        "_id", "codigo_vehiculo", "placa", "tipo_vehiculo", "km_recorridos", "n_cargas", "costo_total_por_km",
        "rendimiento_nominal_km_l", "rendimiento_real_km_l", "rendimiento_flotilla_km_l", "desviacion_pct",
        F.when(gap.isNull(), "SIN_DATOS").when(gap >= -5, "EN_LINEA").when(gap >= -15, "POR_DEBAJO")
         .otherwise("MUY_POR_DEBAJO").alias("banda"))


# ---------------------------------------------------------------- fuel

def _fuel_sums() -> list[Column]:
    return [F.count(F.lit(1)).alias("cargas"), F.sum("litros").alias("litros"), F.sum("costo_total").alias("costo"),
            F.coalesce(F.sum("km_desde_carga_anterior"), F.lit(0.0)).alias("km")]


def _positive_ratio(numerator: str, denominator: str) -> Column:
    return F.when(F.col(denominator) > 0, F.col(numerator) / F.col(denominator))


def fuel_totals(derived: DataFrame) -> DataFrame:
    """One row over all loads: count, litres, cost, distance, mean price and the two ratios per distance."""
    return derived.agg(*_fuel_sums()).select(
        "*", _positive_ratio("costo", "litros").alias("precio_medio"),
        _positive_ratio("km", "litros").alias("rendimiento_km_l"), _positive_ratio("costo", "km").alias("costo_por_km"))


def fuel_by_vehicle(derived: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Consumption per known vehicle, dearest first, with the least efficient one marked.

    ``derived`` are loads with cost and distance. Ranking sorts one row per vehicle.
    """
    known = vehicles.select(F.col("_id").alias("vehiculo_id"), "codigo_vehiculo", "placa")
    df = derived.groupBy("vehiculo_id").agg(*_fuel_sums()).join(known, "vehiculo_id")
    df = df.withColumn("rendimiento_km_l", _positive_ratio("km", "litros"))
    worst = df.where("rendimiento_km_l != 0").agg(
        F.min_by("vehiculo_id", F.struct("rendimiento_km_l", "vehiculo_id")).alias("_peor"))
    rank = F.row_number().over(Window.orderBy(F.col("costo").desc(), "vehiculo_id"))
    return df.crossJoin(F.broadcast(worst)).select(
        rank.alias("rango"), "vehiculo_id", "codigo_vehiculo", "placa", "cargas", "litros", "costo", "km",
        "rendimiento_km_l", _positive_ratio("costo", "km").alias("costo_por_km"),
        F.coalesce(F.col("vehiculo_id") == F.col("_peor"), F.lit(False)).alias("peor_rendimiento"))


def fuel_fact(derived: DataFrame) -> DataFrame:
    return derived.select(
        F.lit("COMBUSTIBLE").alias("hecho"), "_id", date_key("fecha").alias("fecha_id"), "vehiculo_id",
        F.col("costo_total").alias("costo"), "litros", "km_desde_carga_anterior", "rendimiento_km_l",
        F.lit(None).cast("int").alias("duracion_dias"))


def maintenance_fact(orders: DataFrame) -> DataFrame:
    """Completed services with their days out of service."""
    none = F.lit(None).cast("double")
    done = orders.where((F.col("estatus") == "REALIZADO") & F.col("fecha_realizada").isNotNull())
    return done.select(
        F.lit("MANTENIMIENTO").alias("hecho"), "_id", date_key("fecha_realizada").alias("fecha_id"), "vehiculo_id",
        "costo", none.alias("litros"), none.alias("km_desde_carga_anterior"), none.alias("rendimiento_km_l"),
        features.days_out_of_service().alias("duracion_dias"))


def mark_known(df: DataFrame, key: str, dimension: DataFrame, name: str) -> DataFrame:
    """Add whether ``key`` is an id of ``dimension``; no row is lost or repeated."""
    ids = dimension.select(F.col("_id").alias("_known")).distinct()
    return df.join(ids, df[key] == ids["_known"], "left").withColumn(name, F.col("_known").isNotNull()).drop("_known")


# ---------------------------------------------------------------- deliveries

def route_delay_history(raw: DataFrame) -> DataFrame:
    """Per kept delivery, count, mean delay and late share of its route's measurable deliveries of earlier days.

    Deliveries are first added up per route and day, so the running totals
    go over one row a day, however busy a route is. Delays are whole tenths
    of a minute and are added up as such, exactly.
    """
    kept = cleaning.with_delay(cleaning.normalise_text(cleaning.dedupe_deliveries(raw))).select(
        "_id", "ruta_id", F.to_date("fecha").alias("_dia"), "retraso_min",
        (cleaning.quality_label() == cleaning.OK).alias("_ok"))
    ok = F.col("_ok")
    days = kept.groupBy("ruta_id", "_dia").agg(
        F.count_if(ok).alias("_n"), F.sum(F.when(ok, F.round(F.col("retraso_min") * 10).cast("long"))).alias("_tenths"),
        F.count_if(ok & (F.col("retraso_min") > config.LATE_THRESHOLD_MIN)).alias("_late"))
    earlier = Window.partitionBy("ruta_id").orderBy("_dia").rowsBetween(Window.unboundedPreceding, -1)
    days = days.where(F.col("ruta_id").isNotNull() & F.col("_dia").isNotNull()).select(
        "ruta_id", "_dia", *[F.sum(name).over(earlier).alias(name) for name in ("_n", "_tenths", "_late")])
    return kept.join(days, ["ruta_id", "_dia"], "left").select(
        "_id", "ruta_id", F.coalesce("_n", F.lit(0)).alias("entregas_previas"),
        safe_ratio(F.col("_tenths") / 10.0, "_n").alias("retraso_historico_min"),
        safe_ratio(100.0 * F.col("_late"), "_n").alias("pct_retrasadas_previas"))


def clock_minutes(text: str) -> Column:
    """Minutes since midnight of a clock text such as 07:05 or 7:5; null for anything else."""
    parts = F.split(text, ":")

    def number(position: int, limit: int) -> Column:
        part = F.trim(F.get(parts, F.lit(position)))
        value = F.when(part.rlike("^[0-9]+$"), part.try_cast("bigint"))
        return F.when(value < limit, value)

    return number(0, 24) * 60 + number(1, 60)


def planned_times(deliveries: DataFrame, trips: DataFrame, routes: DataFrame) -> DataFrame:
    """Planned departure from trip date and route clock, and the default arrival estimate of every delivery."""
    clocks = routes.select(F.col("_id").alias("_ruta"), clock_minutes("hora_salida_programada").alias("_minutes"))
    planned = trips.select(F.col("_id").alias("_viaje"), F.col("ruta_id").alias("_ruta"), F.col("fecha").alias("_fecha"),
                           F.col("hora_salida_programada").alias("_salida")).join(clocks, "_ruta", "left")
    at_clock = F.timestamp_micros(F.unix_micros(F.date_trunc("DAY", "_fecha")) + F.col("_minutes") * 60_000_000)
    travel = F.round(F.col("tiempo_estimado_min") * F.col("orden_parada") * 60_000_000.0).cast("long")
    rows = deliveries.select("_id", "viaje_id", "tiempo_estimado_min", "orden_parada", "hora_estimada_llegada")
    return rows.join(planned, rows["viaje_id"] == planned["_viaje"], "left").select(
        "_id", F.coalesce(at_clock, "_fecha").alias("hora_salida_plan"),
        F.timestamp_micros(F.unix_micros("_salida") + travel).alias("eta_por_defecto"), "hora_estimada_llegada").select(
        "_id", "hora_salida_plan", "eta_por_defecto",
        minutes_between("eta_por_defecto", "hora_estimada_llegada").alias("desfase_min"))
