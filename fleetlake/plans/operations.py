"""Operational jobs: ETA recalculation, folios, planned deliveries, alerts and the trip log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake import config
from fleetlake.operators import cleaning, operations, quality
from fleetlake.plans.common import open_tables
from fleetlake.sources.sinks import run_folder, write_parquet


def _pairs(t):
    return operations.eta_pairs(cleaning.dedupe_deliveries(t.deliveries), t.incidents)


def eta_recalculation(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """ETA before and after each incident for every delivery of its trip still pending then.

    Appends one RECALCULO_ETA tracking event per pair to this run's event
    log; the deliveries' original estimates are never rewritten.
    """
    t = open_tables(spark, base_dir)
    out = output_dir or run_folder(spark, "eta_recalculation")
    write_parquet(_pairs(t), f"{out}/recalculo_eta")
    pairs = spark.read.parquet(f"{out}/recalculo_eta")
    operations.eta_events(pairs).write.mode("append").parquet(f"{out}/eventos_seguimiento")
    return pairs


def daily_folio_numbering(spark: SparkSession, base_dir: str) -> DataFrame:
    """Incident folios INC-yyyyMMdd-NNNN numbered within each UTC day of the start time."""
    inc = open_tables(spark, base_dir).incidents.select("_id", "fecha_hora_inicio")
    seq = operations.daily_sequence(inc, "fecha_hora_inicio", "_id")
    return seq.select("_id", operations.folio("INC", "fecha_hora_inicio", "_seq").alias("folio_nuevo"))


def planned_deliveries(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Planned deliveries of each scheduled trip, appended with a first PROGRAMADA history entry."""
    t = open_tables(spark, base_dir)
    plan = operations.planned_deliveries(t.trips, t.routes, t.consignees, t.vehicles, t.drivers)
    out = output_dir or run_folder(spark, "planned_deliveries")
    history = F.array(F.struct(F.lit("PROGRAMADA").alias("estatus"), F.current_timestamp().alias("fecha_hora"),
                               F.lit("sistema").alias("usuario"), F.lit(None).cast("string").alias("motivo")))
    plan.withColumn("historial_estatus", history).write.mode("append").parquet(f"{out}/entregas_planeadas")
    return spark.read.parquet(f"{out}/entregas_planeadas").drop("historial_estatus")


def maintenance_due_alerts(spark: SparkSession, base_dir: str, as_of=config.DEFAULT_AS_OF,
                           dias_aviso: int = config.MAINTENANCE_WARNING_DAYS) -> DataFrame:
    """Overdue, late and upcoming maintenance orders at ``as_of``."""
    t = open_tables(spark, base_dir)
    return operations.maintenance_due(t.maintenance_orders, t.vehicles, as_of, dias_aviso)


def licence_expiry_alerts(spark: SparkSession, base_dir: str, as_of=config.DEFAULT_AS_OF,
                          dias: int = config.LICENCE_WARNING_DAYS) -> DataFrame:
    """Expired and soon-expiring driver licences at ``as_of``."""
    return operations.licence_expiry(open_tables(spark, base_dir).drivers, as_of, dias)


def open_incident_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Open incidents with the number of deliveries they push back."""
    t = open_tables(spark, base_dir)
    return operations.open_incidents(t.incidents, _pairs(t))


def operative_alert_digest(spark: SparkSession, base_dir: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Maintenance, licence and open-incident alerts in one list with urgency."""
    t = open_tables(spark, base_dir)
    return operations.alert_digest(operations.maintenance_due(t.maintenance_orders, t.vehicles, as_of),
                                   operations.licence_expiry(t.drivers, as_of),
                                   operations.open_incidents(t.incidents, _pairs(t)))


def maintenance_auto_expiry(spark: SparkSession, base_dir: str, as_of=config.DEFAULT_AS_OF,
                            output_dir: str | None = None) -> DataFrame:
    """Expire past-due orders and derive vehicle states; merged tables are written to this run's folder."""
    t = open_tables(spark, base_dir)
    orders, states = operations.maintenance_expiry(t.maintenance_orders, t.vehicles, as_of)
    out = output_dir or run_folder(spark, "maintenance_auto_expiry")
    write_parquet(states, f"{out}/estados")
    written = spark.read.parquet(f"{out}/estados")
    write_parquet(quality.merge_by_key(t.maintenance_orders, orders.select("_id", "estatus")),
                  f"{out}/maintenance_orders")
    updates = written.select("_id", F.col("estado_nuevo").alias("estado_operativo"))
    write_parquet(quality.merge_by_key(t.vehicles, updates), f"{out}/vehicles")
    return written


def trip_event_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chronological tracking log per trip, redelivered copies removed."""
    return operations.trip_event_log(open_tables(spark, base_dir).trip_events)


ETA_RECALCULATION_SQL = """
WITH k AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY viaje_id, cliente_id, orden_parada
                                                        ORDER BY folio_entrega, _id) AS rn FROM deliveries) WHERE rn = 1),
i AS (SELECT _id AS incidente_id, viaje_id, fecha_hora_inicio,
             CASE WHEN fecha_hora_fin IS NOT NULL THEN epoch_us(fecha_hora_fin) - epoch_us(fecha_hora_inicio)
                  ELSE CAST(round(tiempo_perdido_estimado_min * 60000000) AS BIGINT) END AS us
      FROM incidents WHERE viaje_id IS NOT NULL),
p AS (SELECT k._id AS entrega_id, i.incidente_id, i.viaje_id, k.hora_estimada_llegada, i.fecha_hora_inicio, i.us
      FROM k JOIN i ON i.viaje_id = k.viaje_id
      WHERE i.us IS NOT NULL AND coalesce(upper(trim(k.estatus)) <> 'CANCELADA', true)
        AND (k.hora_real_llegada IS NULL OR k.hora_real_llegada > i.fecha_hora_inicio)),
c AS (SELECT *, sum(us) OVER (PARTITION BY entrega_id ORDER BY fecha_hora_inicio, incidente_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum FROM p)
SELECT entrega_id, incidente_id, viaje_id,
       make_timestamp(CAST(epoch_us(hora_estimada_llegada) + cum - us AS BIGINT)) AS eta_anterior,
       make_timestamp(CAST(epoch_us(hora_estimada_llegada) + cum AS BIGINT)) AS eta_nuevo, us / 60000000.0 AS minutos
FROM c
"""

DAILY_FOLIO_SQL = """
SELECT _id, 'INC-' || strftime(timezone('UTC', fecha_hora_inicio), '%Y%m%d') || '-' ||
       lpad(CAST(row_number() OVER (PARTITION BY CAST(timezone('UTC', fecha_hora_inicio) AS DATE)
                                   ORDER BY fecha_hora_inicio, _id) AS VARCHAR), 4, '0') AS folio_nuevo
FROM incidents
"""

TRIP_EVENT_LOG_SQL = """
WITH e AS (SELECT DISTINCT ON (_id) * FROM trip_events)
SELECT viaje_id, CAST(row_number() OVER (PARTITION BY viaje_id ORDER BY fecha_hora, _id) AS INTEGER) AS secuencia,
       _id, tipo_evento, motivo, fecha_hora, (epoch_us(fecha_creacion) - epoch_us(fecha_hora)) / 60000000.0
         AS retraso_llegada_min
FROM e
"""

MAINTENANCE_DUE_ALERTS_SQL = """
WITH o AS (SELECT *, datediff('day', CAST(timezone('UTC', fecha_programada) AS DATE), DATE '2026-03-02') * -1 AS dias
           FROM maintenance_orders WHERE estatus IN ('PROGRAMADO', 'VENCIDO')),
s AS (SELECT *, CASE WHEN estatus = 'VENCIDO' THEN 'VENCIDO'
                     WHEN fecha_programada < TIMESTAMPTZ '2026-03-02 00:00:00+00' THEN 'ATRASADO'
                     WHEN dias BETWEEN 0 AND 7 THEN 'PROXIMO' END AS situacion FROM o)
SELECT s._id, s.folio_mantenimiento, s.vehiculo_id, v.codigo_vehiculo, v.placa, s.tipo, s.fecha_programada,
       CAST(s.dias AS INTEGER) AS dias, s.situacion
FROM s LEFT JOIN vehicles v ON v._id = s.vehiculo_id WHERE s.situacion IS NOT NULL
"""

LICENCE_EXPIRY_ALERTS_SQL = """
WITH d AS (SELECT _id, codigo_operador, nombre_completo, licencia.numero AS numero_licencia,
                  licencia.vigencia AS vigencia FROM drivers
           WHERE coalesce(activo, true) AND licencia.vigencia IS NOT NULL),
s AS (SELECT *, CAST(floor((epoch_us(vigencia) - epoch_us(TIMESTAMPTZ '2026-03-02 00:00:00+00')) / 86400000000.0)
                     AS INTEGER) AS dias_restantes,
             CASE WHEN vigencia < TIMESTAMPTZ '2026-03-02 00:00:00+00' THEN 'VENCIDA'
                  WHEN vigencia <= TIMESTAMPTZ '2026-04-01 00:00:00+00' THEN 'POR_VENCER' END AS situacion FROM d)
SELECT * FROM s WHERE situacion IS NOT NULL
"""

OPEN_INCIDENT_LIST_SQL = f"""
WITH pairs AS ({ETA_RECALCULATION_SQL}),
a AS (SELECT incidente_id, count(*) AS n FROM pairs GROUP BY 1)
SELECT i._id, i.folio_incidente, i.tipo, i.severidad, i.viaje_id, i.fecha_hora_inicio, coalesce(a.n, 0) AS afectadas
FROM incidents i LEFT JOIN a ON a.incidente_id = i._id WHERE i.fecha_hora_fin IS NULL
"""

OPERATIVE_ALERT_DIGEST_SQL = f"""
WITH m AS ({MAINTENANCE_DUE_ALERTS_SQL}),
l AS ({LICENCE_EXPIRY_ALERTS_SQL}),
o AS ({OPEN_INCIDENT_LIST_SQL})
SELECT 'MANTENIMIENTO' AS tipo, _id AS entidad, situacion,
       CASE situacion WHEN 'VENCIDO' THEN 1 WHEN 'ATRASADO' THEN 2 ELSE 3 END AS urgencia, fecha_programada AS fecha
FROM m
UNION ALL
SELECT 'LICENCIA', _id, situacion, CASE situacion WHEN 'VENCIDA' THEN 1 ELSE 3 END, vigencia FROM l
UNION ALL
SELECT 'INCIDENTE', _id, 'ABIERTO', CASE WHEN coalesce(upper(trim(severidad)) = 'ALTA', false) THEN 1 ELSE 2 END,
       fecha_hora_inicio FROM o
"""

MAINTENANCE_AUTO_EXPIRY_SQL = """
WITH o AS (SELECT vehiculo_id, CASE WHEN estatus = 'PROGRAMADO' AND fecha_programada < TIMESTAMPTZ '2026-03-02 00:00:00+00'
                                    THEN 'VENCIDO' ELSE estatus END AS estatus FROM maintenance_orders),
c AS (SELECT vehiculo_id, count(*) AS n FROM o WHERE estatus = 'VENCIDO' GROUP BY 1)
SELECT v._id, coalesce(c.n, 0) AS ordenes_vencidas, v.estado_operativo AS estado_anterior,
       CASE WHEN v.estado_operativo = 'BAJA' THEN 'BAJA' WHEN coalesce(c.n, 0) > 0 THEN 'EN_MANTENIMIENTO'
            WHEN v.estado_operativo = 'EN_MANTENIMIENTO' THEN 'DISPONIBLE' ELSE v.estado_operativo END AS estado_nuevo
FROM vehicles v LEFT JOIN c ON c.vehiculo_id = v._id
"""

PLANNED_DELIVERIES_SQL = """
WITH t AS (SELECT t._id AS viaje_id, t.vehiculo_id, t.operador_id, t.hora_salida_programada, r.paradas
           FROM trips t JOIN routes r ON r._id = t.ruta_id WHERE t.estatus = 'PROGRAMADO'),
s AS (SELECT viaje_id, vehiculo_id, operador_id, hora_salida_programada, i AS posicion, paradas[i] AS p,
             list_sum(list_transform(paradas[1:i], lambda x: coalesce(x.tiempo_estimado_min, 0.0))) AS cum
      FROM (SELECT *, unnest(range(1, len(paradas) + 1)) AS i FROM t WHERE paradas IS NOT NULL))
SELECT s.viaje_id, CAST(s.posicion AS INTEGER) AS posicion, s.p.orden AS orden, s.p.cliente_id AS cliente_id,
       make_timestamp(CAST(epoch_us(s.hora_salida_programada) + round(s.cum * 60000000) AS BIGINT))
         AS hora_estimada_llegada,
       s.p.tiempo_estimado_min AS tiempo_estimado_min, c.nombre AS nombre_cliente, v.placa,
       d.nombre_completo AS nombre_operador, 'PROGRAMADA' AS estatus
FROM s LEFT JOIN consignees c ON c._id = s.p.cliente_id LEFT JOIN vehicles v ON v._id = s.vehiculo_id
LEFT JOIN drivers d ON d._id = s.operador_id
"""
