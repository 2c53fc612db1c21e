"""Raw extraction jobs: checked snapshot of every table and a flat CSV export of deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetlake.plans.common import open_tables
from fleetlake.sources.schemas import DELIVERIES, SCHEMAS, TABLE_NAMES
from fleetlake.sources.published import Area, area_of
from fleetlake.sources.sinks import flatten_nested_to_json, write_csv, write_parquet
from fleetlake.sources.typed_csv import read_typed_csv


def raw_extract_snapshot(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Read the ten tables with their declared schemas, publish a raw copy of each, return a control table.

    A part file whose schema differs from the declaration fails the job. Row
    counts are read back from the written copies, so the control table
    describes what landed in the raw area.
    """
    t = open_tables(spark, base_dir)
    area = area_of(spark, "raw_extract_snapshot", base_dir, output_dir)
    version = area.new_version()
    parts = []
    for name in TABLE_NAMES:
        write_parquet(t[name], area.path(version, name))
        copy = spark.read.schema(SCHEMAS[name]).parquet(area.path(version, name))
        parts.append(copy.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table"), "n_rows", F.lit(len(SCHEMAS[name].fields)).alias("n_columns")))
    area.publish(version)
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


FLAT_COLUMNS = ["_id", "folio_entrega", "viaje_id", "estatus", "hora_estimada_llegada", "hora_real_llegada",
                "historial_estatus", "incidentes_ids", "observaciones"]


def raw_flat_export(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Deliveries with nested columns rendered as JSON text, published as CSV with header."""
    flat = flatten_nested_to_json(open_tables(spark, base_dir).deliveries)
    area = area_of(spark, "raw_flat_export", base_dir, output_dir)
    version = area.new_version()
    write_csv(flat, area.path(version, "entregas_csv"))
    area.publish(version)
    return flat.select(*FLAT_COLUMNS)


RAW_EXTRACT_SNAPSHOT_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS \"table\", count(*) AS n_rows, {len(SCHEMAS[name].fields)} AS n_columns FROM {name}"
    for name in TABLE_NAMES)

# The data columns of the delivery CSV with their types.
IMPORTED = StructType([DELIVERIES[name] for name in (
    "_id", "folio_entrega", "viaje_id", "estatus", "orden_parada", "distancia_km", "hora_estimada_llegada", "hora_real_llegada",
    "historial_estatus", "incidentes_ids", "observaciones")])


def import_delivery_csv(spark: SparkSession, path: str, area: Area) -> DataFrame:
    """Read a delivery CSV with declared types; publish readable records as a table and the others apart, with their text."""
    records = read_typed_csv(spark, path, IMPORTED, always=("_id", "folio_entrega"))
    version = area.new_version()
    write_parquet(records, area.path(version, "registros"))
    records = area.read("registros", version)
    write_parquet(records.where("legible").select(*IMPORTED.names), area.path(version, "entregas"))
    write_parquet(records.where("not legible").select("_id", "folio_entrega", "columna_invalida", "original"),
                  area.path(version, "ilegibles"))
    area.publish(version)
    return records.drop("original")
