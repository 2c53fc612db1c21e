"""Operational derivations: ETA recalculation, folio numbering, planned deliveries and alerts."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake import config
from fleetlake.functions.columns import is_active, upper_trim


# ---------------------------------------------------------------- ETA recalculation

def incident_eta_micros(incidents: DataFrame) -> DataFrame:
    """Incidents that move ETAs: with a trip and known minutes, as exact microseconds.

    Minutes are the measured duration when the incident is closed, else
    the estimate; incidents with neither move nothing and are dropped.
    """
    measured = F.unix_micros("fecha_hora_fin") - F.unix_micros("fecha_hora_inicio")
    estimated = F.round(F.col("tiempo_perdido_estimado_min") * 60_000_000).cast("long")
    df = incidents.where(F.col("viaje_id").isNotNull()).select(
        F.col("_id").alias("incidente_id"), "viaje_id", "fecha_hora_inicio",
        F.when(F.col("fecha_hora_fin").isNotNull(), measured).otherwise(estimated).alias("_us"))
    return df.where(F.col("_us").isNotNull()).withColumn("minutos", F.col("_us") / F.lit(60_000_000.0))


def eta_pairs(kept: DataFrame, incidents: DataFrame) -> DataFrame:
    """One row per (delivery, incident) with the ETA before and after the incident.

    Deliveries join the incidents of their trip (equi-join on ``viaje_id``;
    a trip holds a handful of stops, so a key never fans out widely). A
    delivery is pending at an incident when it is not cancelled and has no
    arrival, or arrives after the incident started. Per delivery the
    incidents apply in (start, id) order: a running sum of exact
    microseconds over a window partitioned by delivery.
    """
    return eta_pairs_from(kept, incident_eta_micros(incidents))


# What the recalculation needs of a delivery.
ETA_DELIVERY_COLUMNS = ("_id", "viaje_id", "hora_estimada_llegada", "hora_real_llegada", "estatus")


def eta_pairs_from(kept: DataFrame, inc: DataFrame) -> DataFrame:
    """:func:`eta_pairs` over incidents already reduced to (incidente_id, viaje_id, fecha_hora_inicio, _us)."""
    inc = inc.withColumn("minutos", F.col("_us") / F.lit(60_000_000.0))
    d = kept.select(F.col("_id").alias("entrega_id"), "viaje_id", "hora_estimada_llegada", "hora_real_llegada",
                    upper_trim("estatus").alias("_st"))
    pending = (~F.coalesce(F.col("_st") == "CANCELADA", F.lit(False))
               & (F.col("hora_real_llegada").isNull() | (F.col("hora_real_llegada") > F.col("fecha_hora_inicio"))))
    pairs = d.join(inc, "viaje_id", "inner").where(pending)
    w = (Window.partitionBy("entrega_id").orderBy("fecha_hora_inicio", "incidente_id")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    cum = F.sum("_us").over(w)
    base = F.unix_micros("hora_estimada_llegada")
    return pairs.select(
        "entrega_id", "incidente_id", "viaje_id",
        F.timestamp_micros(base + cum - F.col("_us")).alias("eta_anterior"),
        F.timestamp_micros(base + cum).alias("eta_nuevo"),
        "minutos")


def eta_events(pairs: DataFrame) -> DataFrame:
    """RECALCULO_ETA tracking events, one per pair, carrying the old and new ETA."""
    return pairs.select(
        F.sha2(F.concat_ws("|", F.lit("RECALCULO_ETA"), "entrega_id", "incidente_id"), 256).substr(1, 24).alias("_id"),
        "viaje_id", F.lit("RECALCULO_ETA").alias("tipo_evento"), F.col("entrega_id"),
        F.concat(F.lit("incidente "), F.col("incidente_id")).alias("motivo"),
        "eta_anterior", "eta_nuevo", F.lit("SIMULADO").alias("origen_dato"),
        F.current_timestamp().alias("fecha_creacion"))


# ---------------------------------------------------------------- sequential numbering

def daily_sequence(df: DataFrame, ts: str, tiebreak: str, out: str = "_seq") -> DataFrame:
    """Number rows 1..n within each UTC date of ``ts`` in (ts, tiebreak) order, without gaps.

    A busy day is split into minute buckets: rows are numbered within
    (date, minute) and offset by the running count of the day's earlier
    minutes, computed on the small (date, minute) count table. No task ever
    holds more than one minute of one day.
    """
    day = F.to_date(F.col(ts))
    minute = F.date_trunc("minute", F.col(ts))
    keyed = df.withColumn("_day", day).withColumn("_min", minute)
    local = keyed.withColumn("_rn", F.row_number().over(
        Window.partitionBy("_day", "_min").orderBy(F.col(ts), F.col(tiebreak))))
    counts = keyed.groupBy("_day", "_min").agg(F.count(F.lit(1)).alias("_c"))
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_c").over(
        Window.partitionBy("_day").orderBy("_min").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return (local.join(offsets.select("_day", "_min", "_off"), ["_day", "_min"], "left")
                 .withColumn(out, (F.col("_off") + F.col("_rn")).cast("long"))
                 .drop("_day", "_min", "_rn", "_off"))


def folio(prefix: str, ts: str, seq: str) -> Column:
    """Business folio PREFIX-yyyyMMdd-NNNN (at least four digits)."""
    return F.concat(F.lit(prefix + "-"), F.date_format(F.col(ts), "yyyyMMdd"), F.lit("-"),
                    F.format_string("%04d", F.col(seq)))


# ---------------------------------------------------------------- planned deliveries

def planned_deliveries(trips: DataFrame, routes: DataFrame, consignees: DataFrame, vehicles: DataFrame,
                       drivers: DataFrame) -> DataFrame:
    """Planned deliveries of every scheduled trip from its route's stop list.

    Cumulative ETAs are computed inside each route row with higher-order
    functions (a prefix sum over a stop list of a few entries), so the
    stops are exploded once, after the running sums, with no window shuffle.
    """
    stops = F.coalesce(F.col("paradas"), F.array())
    with_eta = F.transform(stops, lambda p, i: F.struct(
        (i + 1).alias("posicion"), p["orden"].alias("orden"), p["cliente_id"].alias("cliente_id"),
        p["tiempo_estimado_min"].alias("tiempo_estimado_min"),
        F.aggregate(F.slice(stops, 1, i + 1), F.lit(0.0),
                    lambda acc, s: acc + F.coalesce(s["tiempo_estimado_min"], F.lit(0.0))).alias("_cum")))
    r = routes.select(F.col("_id").alias("_rid"), with_eta.alias("_stops"))
    t = trips.where(F.col("estatus") == "PROGRAMADO").select(
        F.col("_id").alias("viaje_id"), "ruta_id", "vehiculo_id", "operador_id", "hora_salida_programada")
    df = t.join(r, t["ruta_id"] == r["_rid"], "inner").select(
        "viaje_id", "vehiculo_id", "operador_id", "hora_salida_programada", F.explode("_stops").alias("s"))
    df = df.select("viaje_id", "vehiculo_id", "operador_id", "hora_salida_programada", "s.*")
    df = df.withColumn("hora_estimada_llegada", F.timestamp_micros(
        F.unix_micros("hora_salida_programada") + F.round(F.col("_cum") * 60_000_000).cast("long")))
    c = consignees.select(F.col("_id").alias("cliente_id"), F.col("nombre").alias("nombre_cliente"))
    v = vehicles.select(F.col("_id").alias("vehiculo_id"), "placa")
    d = drivers.select(F.col("_id").alias("operador_id"), F.col("nombre_completo").alias("nombre_operador"))
    df = df.join(c, "cliente_id", "left").join(v, "vehiculo_id", "left").join(d, "operador_id", "left")
    return df.select("viaje_id", F.col("posicion").cast("int"), F.col("orden").cast("int"), "cliente_id",
                     "hora_estimada_llegada", "tiempo_estimado_min", "nombre_cliente", "placa", "nombre_operador",
                     F.lit("PROGRAMADA").alias("estatus"))


# ---------------------------------------------------------------- alerts

def _ts(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value)
    if isinstance(value, _dt.datetime) and value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    return F.lit(value).cast("timestamp")


def maintenance_due(orders: DataFrame, vehicles: DataFrame, as_of=config.DEFAULT_AS_OF,
                    dias_aviso: int = config.MAINTENANCE_WARNING_DAYS) -> DataFrame:
    now = _ts(as_of)
    dias = F.datediff(F.to_date("fecha_programada"), F.to_date(now))
    situacion = (F.when(F.col("estatus") == "VENCIDO", "VENCIDO")
                  .when((F.col("estatus") == "PROGRAMADO") & (F.col("fecha_programada") < now), "ATRASADO")
                  .when((F.col("estatus") == "PROGRAMADO") & (dias >= 0) & (dias <= dias_aviso), "PROXIMO"))
    o = orders.where(F.col("estatus").isin(list(config.OPEN_MAINTENANCE_STATUSES))).select(
        "_id", "folio_mantenimiento", "vehiculo_id", "tipo", "fecha_programada", dias.cast("int").alias("dias"),
        situacion.alias("situacion")).where(F.col("situacion").isNotNull())
    v = vehicles.select(F.col("_id").alias("vehiculo_id"), "codigo_vehiculo", "placa")
    return o.join(v, "vehiculo_id", "left").select(
        "_id", "folio_mantenimiento", "vehiculo_id", "codigo_vehiculo", "placa", "tipo", "fecha_programada",
        "dias", "situacion")


def licence_expiry(drivers: DataFrame, as_of=config.DEFAULT_AS_OF, dias: int = config.LICENCE_WARNING_DAYS) -> DataFrame:
    now = _ts(as_of)
    vig = F.col("licencia.vigencia")
    situacion = (F.when(vig < now, "VENCIDA")
                  .when((vig >= now) & (vig <= F.timestamp_add("DAY", F.lit(int(dias)), now)), "POR_VENCER"))
    df = drivers.where(is_active() & vig.isNotNull()).select(
        "_id", "codigo_operador", "nombre_completo", F.col("licencia.numero").alias("numero_licencia"),
        vig.alias("vigencia"),
        F.floor((F.unix_micros(vig) - F.unix_micros(now)) / F.lit(86_400_000_000)).cast("int").alias("dias_restantes"),
        situacion.alias("situacion"))
    return df.where(F.col("situacion").isNotNull())


def open_incidents(incidents: DataFrame, pairs: DataFrame) -> DataFrame:
    affected = pairs.groupBy("incidente_id").agg(F.count(F.lit(1)).alias("afectadas"))
    o = incidents.where(F.col("fecha_hora_fin").isNull())
    return o.join(affected, o["_id"] == affected["incidente_id"], "left").select(
        "_id", "folio_incidente", "tipo", "severidad", "viaje_id", "fecha_hora_inicio",
        F.coalesce(F.col("afectadas"), F.lit(0)).cast("long").alias("afectadas"))


def alert_digest(maintenance: DataFrame, licences: DataFrame, open_inc: DataFrame) -> DataFrame:
    m = maintenance.select(F.lit("MANTENIMIENTO").alias("tipo"), F.col("_id").alias("entidad"), "situacion",
                           F.when(F.col("situacion") == "VENCIDO", 1).when(F.col("situacion") == "ATRASADO", 2)
                            .otherwise(3).alias("urgencia"), F.col("fecha_programada").alias("fecha"))
    lic = licences.select(F.lit("LICENCIA").alias("tipo"), F.col("_id").alias("entidad"), "situacion",
                          F.when(F.col("situacion") == "VENCIDA", 1).otherwise(3).alias("urgencia"),
                          F.col("vigencia").alias("fecha"))
    inc = open_inc.select(F.lit("INCIDENTE").alias("tipo"), F.col("_id").alias("entidad"),
                          F.lit("ABIERTO").alias("situacion"),
                          F.when(F.coalesce(upper_trim("severidad") == "ALTA", F.lit(False)), 1).otherwise(2)
                           .alias("urgencia"), F.col("fecha_hora_inicio").alias("fecha"))
    return m.unionByName(lic).unionByName(inc).withColumn("urgencia", F.col("urgencia").cast("int"))


def maintenance_expiry(orders: DataFrame, vehicles: DataFrame, as_of=config.DEFAULT_AS_OF):
    """Expire past-due scheduled orders and derive the vehicle states that follow.

    Returns (orders after the rule, per-vehicle result).
    """
    now = _ts(as_of)
    expired = (F.col("estatus") == "PROGRAMADO") & (F.col("fecha_programada") < now)
    new_orders = orders.withColumn("estatus", F.when(expired, F.lit("VENCIDO")).otherwise(F.col("estatus")))
    counts = new_orders.where(F.col("estatus") == "VENCIDO").groupBy("vehiculo_id").agg(
        F.count(F.lit(1)).alias("ordenes_vencidas"))
    v = vehicles.select("_id", F.col("estado_operativo").alias("estado_anterior"))
    df = v.join(counts, v["_id"] == counts["vehiculo_id"], "left").drop("vehiculo_id")
    df = df.withColumn("ordenes_vencidas", F.coalesce(F.col("ordenes_vencidas"), F.lit(0)).cast("long"))
    nuevo = (F.when(F.col("estado_anterior") == "BAJA", "BAJA")
              .when(F.col("ordenes_vencidas") > 0, "EN_MANTENIMIENTO")
              .when(F.col("estado_anterior") == "EN_MANTENIMIENTO", "DISPONIBLE")
              .otherwise(F.col("estado_anterior")))
    return new_orders, df.select("_id", "ordenes_vencidas", "estado_anterior", nuevo.alias("estado_nuevo"))


def trip_event_log(events: DataFrame) -> DataFrame:
    """Chronological per-trip log with redelivered copies (same ``_id``) counted once."""
    one = events.dropDuplicates(["_id"])
    w = Window.partitionBy("viaje_id").orderBy("fecha_hora", "_id")
    return one.select(
        "viaje_id", F.row_number().over(w).cast("int").alias("secuencia"), "_id", "tipo_evento", "motivo",
        "fecha_hora",
        ((F.unix_micros("fecha_creacion") - F.unix_micros("fecha_hora")) / F.lit(60_000_000.0))
        .alias("retraso_llegada_min"))

