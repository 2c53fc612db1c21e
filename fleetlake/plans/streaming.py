"""Streaming jobs, each run to completion with an ``availableNow`` trigger and its own checkpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlake.session import ensure_utc
from fleetlake.sources.sinks import run_folder
from fleetlake.plans.operations import ETA_RECALCULATION_SQL
from fleetlake.streaming import jobs


def _out(spark: SparkSession, job: str, output_dir: str | None) -> str:
    ensure_utc(spark)
    return output_dir or run_folder(spark, job)


def trip_event_stream_ingest(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Tracking log read as a stream, redelivered copies dropped, written by event date."""
    log = jobs.ingest_trip_events(spark, base_dir, _out(spark, "trip_event_stream_ingest", output_dir))
    return log.select("_id", "viaje_id", "tipo_evento", "entrega_id", "motivo", "fecha_hora", "origen_dato",
                      "fecha_creacion")


def trip_incident_counter_stream(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Incident counter per trip maintained from the tracking stream."""
    return jobs.count_incidents(spark, base_dir, _out(spark, "trip_incident_counter_stream", output_dir))


def eta_recalculation_stream(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """ETA recalculation with incidents read as a stream; same pairs as the batch job."""
    return jobs.recalculate_etas(spark, base_dir, _out(spark, "eta_recalculation_stream", output_dir))


def weekly_late_rate_stream(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Weekly late rate over deliveries read as a stream, with late copies handled by the key rule."""
    return jobs.weekly_late_rate(spark, base_dir, _out(spark, "weekly_late_rate_stream", output_dir))


TRIP_INCIDENT_COUNTER_SQL = """
SELECT viaje_id, count(DISTINCT _id) AS total_incidentes, max(fecha_hora) AS ultimo_incidente
FROM trip_events WHERE tipo_evento = 'INCIDENTE' GROUP BY viaje_id
"""

WEEKLY_LATE_RATE_SQL = """
WITH k AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY viaje_id, cliente_id, orden_parada
                                                        ORDER BY folio_entrega, _id) AS rn FROM deliveries) WHERE rn = 1),
o AS (SELECT *, sign(epoch_us(hora_real_llegada) - epoch_us(hora_estimada_llegada)) *
             ((abs(epoch_us(hora_real_llegada) - epoch_us(hora_estimada_llegada)) * 10 + 30000000) // 60000000) / 10.0
             AS r
      FROM k WHERE coalesce(upper(trim(estatus)) <> 'CANCELADA', true) AND hora_real_llegada IS NOT NULL)
SELECT CAST(date_trunc('week', CAST(timezone('UTC', fecha) AS DATE)) AS DATE) AS semana, count(*) AS entregas,
       count(*) FILTER (WHERE r > 15) AS retrasadas, avg(r) AS retraso_medio_min,
       100.0 * count(*) FILTER (WHERE r > 15) / count(*) AS pct_retrasadas
FROM o GROUP BY 1
"""

TRIP_EVENT_INGEST_SQL = """
SELECT DISTINCT ON (_id) _id, viaje_id, tipo_evento, entrega_id, motivo, fecha_hora, origen_dato, fecha_creacion
FROM trip_events
"""

ETA_RECALCULATION_STREAM_SQL = ETA_RECALCULATION_SQL
