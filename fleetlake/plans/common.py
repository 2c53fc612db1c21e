"""Helpers shared by the runnable jobs and their reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.operators import cleaning
from fleetlake.session import ensure_utc
from fleetlake.sources.published import area_of
from fleetlake.sources.tables import Tables

# Session setting: with the value "warehouse", reports read the delivery fact last loaded from their folder.
REPORT_SOURCE = "fleetlake.reports.source"
WAREHOUSE = "star_schema_load"


def open_tables(spark: SparkSession, base_dir: str) -> Tables:
    """Tables under ``base_dir``, with the session pinned to UTC."""
    ensure_utc(spark)
    return Tables(spark, base_dir)


def measurable_deliveries(t: Tables) -> DataFrame:
    """Deliveries with a known delay: cleaned from the raw table, or those of the loaded fact if the session asks so.

    The fact spares every report the cleaning; its label is a plain filter that reaches the scan.
    """
    if t.spark.conf.get(REPORT_SOURCE, "raw") == "warehouse":
        fact = area_of(t.spark, WAREHOUSE, t.base_dir).read("hecho_entrega")
        return fact.where(F.col("calidad_dato") == cleaning.OK)
    return cleaning.ok_deliveries(t.deliveries)


# DuckDB text shared by the SQL versions of the jobs (tables are registered as
# views under their own names). The delay is computed on the exact
# microsecond difference and rounded half away from zero to 0.1 minute.
DELAY_SQL = ("CASE WHEN hora_real_llegada IS NULL OR hora_estimada_llegada IS NULL THEN NULL ELSE "
             "sign(epoch_us(hora_real_llegada) - epoch_us(hora_estimada_llegada)) * "
             "((abs(epoch_us(hora_real_llegada) - epoch_us(hora_estimada_llegada)) * 10 + 30000000) "
             "// 60000000) / 10.0 END")

# Deliveries kept by the business-key rule, with normalised text, delay and label.
CLEAN_CTE = f"""
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY viaje_id, cliente_id, orden_parada
                               ORDER BY folio_entrega, _id) AS dup_pos
  FROM deliveries),
kept AS (
  SELECT * EXCLUDE (estatus, causa_retraso, dup_pos),
         NULLIF(upper(trim(estatus)), '') AS estatus,
         NULLIF(upper(trim(causa_retraso)), '') AS causa_retraso
  FROM ranked WHERE dup_pos = 1),
delayed AS (
  SELECT *, {DELAY_SQL} AS retraso_min FROM kept),
labelled AS (
  SELECT *,
         CASE WHEN retraso_min IS NULL THEN NULL WHEN retraso_min > 15 THEN 1 ELSE 0 END AS es_retraso,
         CASE WHEN estatus = 'CANCELADA' THEN 'NULO_LEGITIMO'
              WHEN hora_real_llegada IS NULL THEN 'SIN_HORA_REAL' ELSE 'OK' END AS calidad_dato
  FROM delayed),
ok AS (SELECT * FROM labelled WHERE calidad_dato = 'OK')"""


def utc_date_sql(col: str) -> str:
    return f"CAST(timezone('UTC', {col}) AS DATE)"


def utc_hour_sql(col: str) -> str:
    return f"hour(timezone('UTC', {col}))"
