"""Row-level derivations and the joins that attach context to deliveries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.columns import (
    date_key,
    day_part,
    floor_days_between,
    minutes_between,
    safe_ratio,
    weekday0,
)


# ---------------------------------------------------------------- calendar

def time_features(df: DataFrame) -> DataFrame:
    """Add fecha_id, dia_semana (0 = Monday), es_fin_semana, mes, hora and franja_horaria.

    Calendar fields come from ``fecha``; hour and day-part from the
    estimated arrival. All in UTC.
    """
    return (df.withColumn("fecha_id", date_key("fecha"))
              .withColumn("dia_semana", weekday0("fecha"))
              .withColumn("es_fin_semana", (F.col("dia_semana") >= 5).cast("int"))
              .withColumn("mes", F.month("fecha"))
              .withColumn("hora", F.hour("hora_estimada_llegada"))
              .withColumn("franja_horaria", day_part("hora")))


# ---------------------------------------------------------------- routes

def route_totals(routes: DataFrame) -> DataFrame:
    """Stop totals computed from the stop array without exploding it.

    numero_paradas (0 for null), distancia_total_km and
    tiempo_estimado_total_min (0 for an empty list) and the effective speed
    distance / (minutes / 60), null when the planned time is 0.
    """
    stops = F.coalesce(F.col("paradas"), F.array())
    dist = F.aggregate(stops, F.lit(0.0), lambda acc, s: acc + F.coalesce(s["distancia_desde_anterior_km"], F.lit(0.0)))
    mins = F.aggregate(stops, F.lit(0.0), lambda acc, s: acc + F.coalesce(s["tiempo_estimado_min"], F.lit(0.0)))
    return (routes.withColumn("numero_paradas", F.size(stops).cast("int"))
                  .withColumn("distancia_total_km", dist)
                  .withColumn("tiempo_estimado_total_min", mins)
                  .withColumn("velocidad_efectiva_kmh",
                              safe_ratio(F.col("distancia_total_km"), F.col("tiempo_estimado_total_min") / 60.0)))


# ---------------------------------------------------------------- trips, fuel, incidents, maintenance

def trip_derivations(trips: DataFrame) -> DataFrame:
    """Departure delay (min), kilometres driven and real duration (min) per trip."""
    return trips.select(
        "_id",
        minutes_between("hora_salida_programada", "hora_salida_real").alias("retraso_salida_min"),
        (F.col("odometro_final_km") - F.col("odometro_inicial_km")).alias("km_recorridos"),
        minutes_between("hora_salida_real", "hora_regreso_real").alias("duracion_real_min"))


def neighbours(df: DataFrame, key: str, ts: str, tiebreak: str, value: str) -> DataFrame:
    """Previous and next ``value`` of each row within its key, in (ts, tiebreak) order.

    Adds ``_prev``/``_next`` (the neighbours' values) and ``_has_prev``/
    ``_has_next``. Rather than one window per key (a key holding a third of
    the rows would be one task), rows are windowed per (key, UTC day); the
    first and last row of every (key, day) go to a small edge table whose
    own lag/lead across days supplies the neighbours at day boundaries.
    """
    b = df.withColumn("_bucket", F.to_date(F.col(ts)))
    order = [F.col(ts), F.col(tiebreak)]
    w = Window.partitionBy(key, "_bucket").orderBy(*order)
    local = (b.withColumn("_rn", F.row_number().over(w))
              .withColumn("_lag", F.lag(value).over(w)).withColumn("_lead", F.lead(value).over(w)))
    edges = b.groupBy(key, "_bucket").agg(
        F.count(F.lit(1)).alias("_cnt"),
        F.min_by(F.col(value), F.struct(*order)).alias("_first"),
        F.max_by(F.col(value), F.struct(*order)).alias("_last"))
    ew = Window.partitionBy(key).orderBy("_bucket")
    edges = (edges.withColumn("_prev_last", F.lag("_last").over(ew))
                  .withColumn("_prev_exists", F.lag("_cnt").over(ew).isNotNull())
                  .withColumn("_next_first", F.lead("_first").over(ew))
                  .withColumn("_next_exists", F.lead("_cnt").over(ew).isNotNull()))
    j = local.join(edges, [key, "_bucket"], "left")
    first, last = F.col("_rn") == 1, F.col("_rn") == F.col("_cnt")
    return (j.withColumn("_prev", F.when(first, F.col("_prev_last")).otherwise(F.col("_lag")))
             .withColumn("_has_prev", F.when(first, F.col("_prev_exists")).otherwise(F.lit(True)))
             .withColumn("_next", F.when(last, F.col("_next_first")).otherwise(F.col("_lead")))
             .withColumn("_has_next", F.when(last, F.col("_next_exists")).otherwise(F.lit(True)))
             .drop("_bucket", "_rn", "_lag", "_lead", "_cnt", "_first", "_last", "_prev_last", "_prev_exists",
                   "_next_first", "_next_exists"))


def fuel_load_derivations(fuel: DataFrame) -> DataFrame:
    """Per load: total cost, km since the vehicle's previous load (by fecha, _id) and km/l.

    The previous load comes from :func:`neighbours`, which windows per
    (vehicle, day) so a vehicle with a large share of the loads is spread
    over its days.
    """
    with_prev = neighbours(fuel, "vehiculo_id", "fecha", "_id", "odometro_km")
    km = F.when(F.col("_has_prev"), F.col("odometro_km") - F.col("_prev"))
    return (with_prev.withColumn("costo_total", F.col("litros") * F.col("precio_por_litro"))
                     .withColumn("km_desde_carga_anterior", km)
                     .withColumn("rendimiento_km_l", safe_ratio("km_desde_carga_anterior", "litros"))
                     .drop("_prev", "_next", "_has_prev", "_has_next"))


def incident_minutes(incidents: DataFrame) -> DataFrame:
    """Per incident: duracion_min (null while open), abierto and minutos_eta."""
    dur = minutes_between("fecha_hora_inicio", "fecha_hora_fin")
    return (incidents.withColumn("duracion_min", dur)
                     .withColumn("abierto", F.col("fecha_hora_fin").isNull())
                     .withColumn("minutos_eta", F.coalesce(F.col("duracion_min"),
                                                           F.col("tiempo_perdido_estimado_min"))))


def days_out_of_service() -> Column:
    """Whole days from the planned to the actual date of a service, never negative."""
    return F.greatest(floor_days_between("fecha_programada", "fecha_realizada"), F.lit(0))


def maintenance_durations(orders: DataFrame) -> DataFrame:
    """Completed orders: whole days out of service (floor, >= 0) and next due date (+30 d)."""
    done = orders.where((F.col("estatus") == "REALIZADO") & F.col("fecha_realizada").isNotNull())
    return done.select(
        "_id", "vehiculo_id",
        days_out_of_service().alias("duracion_dias"),
        F.timestamp_add("DAY", F.lit(30), F.col("fecha_realizada")).alias("proxima_fecha"))


def incident_minutes_per_delivery(deliveries: DataFrame, incidents: DataFrame) -> DataFrame:
    """Per delivery, the summed duration of the incidents listed on it.

    ``explode_outer`` keeps deliveries with null or empty lists; a repeated
    id counts twice; unknown or open incidents add 0. One join on the
    incident id and one aggregation by delivery id.
    """
    durations = incident_minutes(incidents).select(F.col("_id").alias("_inc_id"), "duracion_min")
    exploded = deliveries.select("_id", F.explode_outer("incidentes_ids").alias("_inc_id"))
    return (exploded.join(durations, on="_inc_id", how="left")
                    .groupBy("_id")
                    .agg(F.sum(F.coalesce(F.col("duracion_min"), F.lit(0.0))).alias("minutos_perdidos_incidentes")))


def incidents_per_trip(incidents: DataFrame) -> DataFrame:
    """Incident count per trip id (incidents without a trip are skipped)."""
    return (incidents.where(F.col("viaje_id").isNotNull())
                     .groupBy(F.col("viaje_id")).agg(F.count(F.lit(1)).alias("incidentes_viaje")))


def asof_backward(left: DataFrame, right: DataFrame, by: str, left_ts: str, right_ts: str,
                  value: str, dated: DataFrame | None = None, per_key: DataFrame | None = None) -> DataFrame:
    """Backward as-of join: for each left row, the latest ``right_ts`` <= ``left_ts`` of the same key.

    Both sides are first reduced to one row per key and UTC day. Over these
    days the last earlier value is carried forward, so a gap of years adds
    nothing; what happened on the row's own day is compared by the instant.
    Left rows meet one day each: their number stays, and a key with very many
    of them is spread over its days. Adds column ``value`` to ``left``; null
    when no right row qualifies.

    ``dated`` may name a cheaper frame than ``left`` with (at least) its keys
    and times, such as the raw scan that ``left`` was derived from. ``per_key``
    has one row per key, with the key under the same name; its other columns
    are added in the same join, so ``left`` is not shuffled for them again.
    """
    asked = (left if dated is None else dated).select(
        F.col(by).alias("_key"), F.to_date(left_ts).alias("_day"), F.lit(None).cast("timestamp").alias("_at"))
    known = right.select(F.col(by).alias("_key"), F.to_date(right_ts).alias("_day"), F.col(right_ts).alias("_at"))
    days = (asked.union(known).where(F.col("_key").isNotNull()).groupBy("_key", "_day")
            .agg(F.sort_array(F.collect_set("_at")).alias("_today"), F.max("_at").alias("_latest")))
    earlier = Window.partitionBy("_key").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("_key", "_day", "_today", F.max("_latest").over(earlier).alias("_earlier"))
    if per_key is not None:
        days = days.join(per_key.withColumnRenamed(by, "_of"), F.col("_key") == F.col("_of"), "left").drop("_of")
    # Rows without a time have a day of their own, where only ``per_key`` applies.
    joined = left.join(days, (F.col(by) == F.col("_key")) & F.to_date(left_ts).eqNullSafe(F.col("_day")), "left")
    same_day = F.try_element_at(F.filter("_today", lambda at: at <= F.col(left_ts)), F.lit(-1))
    return joined.withColumn(value, F.coalesce(same_day, F.col("_earlier"))).drop("_key", "_day", "_today", "_earlier")


def days_since_maintenance(deliveries: DataFrame, orders: DataFrame, dated: DataFrame | None = None,
                           per_vehicle: DataFrame | None = None) -> DataFrame:
    """Per delivery, the last completed maintenance on or before ``fecha`` and whole days since.

    The columns of ``per_vehicle``, which has one row per ``vehiculo_id``, are added too.
    """
    done = orders.where((F.col("estatus") == "REALIZADO") & F.col("fecha_realizada").isNotNull())
    out = asof_backward(deliveries, done, by="vehiculo_id", left_ts="fecha", right_ts="fecha_realizada",
                        value="ultimo_mantenimiento", dated=dated, per_key=per_vehicle)
    return out.withColumn("dias_desde_mantenimiento",
                          floor_days_between("ultimo_mantenimiento", "fecha"))


# ---------------------------------------------------------------- model context

def context_features(clean: DataFrame, routes: DataFrame, vehicles: DataFrame, drivers: DataFrame,
                     consignees: DataFrame, trips: DataFrame, incidents: DataFrame) -> DataFrame:
    """Join each delivery to its catalogues, trip and incidents for the model features.

    Catalogues are unique on ``_id``, so left joins never duplicate a
    delivery; an unmatched join leaves its features null. Join strategy is
    left to AQE: catalogues become broadcast joins when their runtime size
    is small, sort-merge otherwise.
    """
    r = route_totals(routes).select(
        F.col("_id").alias("_r_id"), "zona",
        F.col("numero_paradas").alias("numero_paradas_ruta"),
        F.col("distancia_total_km").alias("distancia_total_ruta_km"), "velocidad_efectiva_kmh")
    v = vehicles.select(F.col("_id").alias("_v_id"), "tipo_vehiculo", "rendimiento_nominal_km_l",
                        F.col("anio").alias("_anio"))
    d = drivers.select(F.col("_id").alias("_d_id"), F.col("fecha_ingreso").alias("_ingreso"))
    c = consignees.select(F.col("_id").alias("_c_id"), "tipo_cliente")
    t = trips.select(F.col("_id").alias("_t_id"),
                     minutes_between("hora_salida_programada", "hora_salida_real").alias("retraso_salida_min"))
    ipt = incidents_per_trip(incidents).withColumnRenamed("viaje_id", "_i_trip")
    df = (clean.join(r, clean["ruta_id"] == r["_r_id"], "left")
               .join(v, clean["vehiculo_id"] == v["_v_id"], "left")
               .join(d, clean["operador_id"] == d["_d_id"], "left")
               .join(c, clean["cliente_id"] == c["_c_id"], "left")
               .join(t, clean["viaje_id"] == t["_t_id"], "left")
               .join(ipt, clean["viaje_id"] == ipt["_i_trip"], "left"))
    exp_days = F.greatest(floor_days_between("_ingreso", "fecha"), F.lit(0))
    df = (df.withColumn("antiguedad_vehiculo_anios",
                        F.when(F.col("_anio").isNotNull(),
                               F.greatest(F.year("fecha") - F.col("_anio"), F.lit(0))).cast("int"))
            .withColumn("experiencia_operador_meses",
                        F.when(F.col("_ingreso").isNotNull(), exp_days / 30.44))
            .withColumn("n_incidentes_acumulados",
                        F.when(F.col("incidentes_ids").isNull(), F.lit(0)).otherwise(F.size("incidentes_ids")).cast("int"))
            .withColumn("incidentes_viaje", F.coalesce(F.col("incidentes_viaje"), F.lit(0)).cast("long")))
    return df.drop("_r_id", "_v_id", "_d_id", "_c_id", "_t_id", "_i_trip", "_anio", "_ingreso")


CONTEXT_COLUMNS = ["_id", "zona", "numero_paradas_ruta", "distancia_total_ruta_km", "velocidad_efectiva_kmh",
                   "tipo_vehiculo", "rendimiento_nominal_km_l", "antiguedad_vehiculo_anios",
                   "experiencia_operador_meses", "tipo_cliente", "retraso_salida_min",
                   "n_incidentes_acumulados", "incidentes_viaje"]
