"""Published tables, the declared fact, footers of part files and the checked batch run."""

import contextlib
import datetime as dt
import io

import pytest
from pyspark.sql import functions as F

from fleetlake.operators import features
from fleetlake.plans import etl, raw
from fleetlake.plans.common import WAREHOUSE
from fleetlake.sources.published import Area, NothingPublished, area_of
from fleetlake.sources.schemas import DELIVERY_FACT, SCHEMAS
from fleetlake.sources.tables import SchemaMismatch, conform, read_table
from oracle import assert_same, duck


def test_readers_get_the_last_complete_version(spark, tmp_path):
    area = Area(spark, str(tmp_path))
    with pytest.raises(NothingPublished):
        area.current()
    first, second = area.new_version(), area.new_version()
    spark.range(3).write.parquet(area.path(first, "t"))
    area.publish(first)
    reader = area.read("t")
    # A version that is still being written, or was never finished, is not seen.
    spark.range(5).write.parquet(area.path(second, "t"))
    assert area.current() == first and area.read("t").count() == 3
    area.publish(second)
    assert area.read("t").count() == 5 and reader.count() == 3


def test_a_missing_or_other_column_fails_the_load(spark):
    row = spark.createDataFrame([], DELIVERY_FACT)
    assert conform(row.withColumn("more", F.lit(1)), DELIVERY_FACT, "fact").columns == DELIVERY_FACT.names
    with pytest.raises(SchemaMismatch, match="missing column zona"):
        conform(row.drop("zona"), DELIVERY_FACT, "fact")
    with pytest.raises(SchemaMismatch, match="column mes"):
        conform(row.withColumn("mes", F.lit("1")), DELIVERY_FACT, "fact")


@pytest.mark.parametrize("drift", [lambda df: df.drop("anio"), lambda df: df.withColumn("anio", F.col("anio").cast("long"))])
def test_one_drifted_part_file_fails_the_job(spark, small_dir, tmp_path, drift):
    path = f"{tmp_path}/vehicles.parquet"
    vehicles = spark.read.parquet(f"{small_dir}/vehicles.parquet")
    vehicles.repartition(3).write.parquet(path)
    assert read_table(spark, str(tmp_path), "vehicles").count() == vehicles.count()
    drift(vehicles).coalesce(1).write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch, match="anio"):
        read_table(spark, str(tmp_path), "vehicles")


def test_raw_copy_replaces_the_last_one(spark, small_dir):
    raw.raw_extract_snapshot(spark, small_dir)
    area = area_of(spark, "raw_extract_snapshot", small_dir)
    before = area.current()
    raw.raw_extract_snapshot(spark, small_dir)
    assert area.current() > before
    assert all(area.read(name).count() == spark.read.parquet(f"{small_dir}/{name}.parquet").count() for name in SCHEMAS)


def test_batch_run_reports_checks_and_stages(spark, odd_dir):
    assert_same(etl.etl_run_checks(spark, odd_dir), duck(odd_dir), etl.ETL_RUN_CHECKS_SQL)
    area = area_of(spark, WAREHOUSE, odd_dir)
    stages = {row["tabla"]: row for row in area.read("etapas").collect()}
    assert stages["hecho_entrega"]["filas"] == area.read("hecho_entrega").count() and stages["dim_ruta"]["segundos"] > 0
    assert area.read("verificaciones").count() == 9


def test_a_dry_run_writes_nothing(spark, odd_dir, tmp_path):
    folder = tmp_path / "warehouse"
    assert etl.etl_run_checks(spark, odd_dir, str(folder), dry_run=True).count() == 9
    assert not folder.exists()


def test_as_of_join_keeps_rows_over_long_gaps(spark):
    def at(text):
        return dt.datetime.fromisoformat(text) if text else None

    left = spark.createDataFrame([(i, key, at(time)) for i, (key, time) in enumerate(
        [("a", "2026-01-05T10:00"), ("a", "2026-01-05T08:00"), ("a", "9999-12-31T00:00"), ("a", "2025-01-01T00:00"), ("b", "2026-01-05T10:00"),
         (None, "2026-01-05T10:00"), ("a", None), ("a", "2026-01-05T09:00")])], "id int, k string, t timestamp")
    right = spark.createDataFrame([("a", at("2025-06-01T00:00")), ("a", at("2026-01-05T09:00")), ("a", at("2026-01-05T11:00")), ("a", None),
                                   (None, at("2020-01-01T00:00"))], "k string, s timestamp")
    joined = features.asof_backward(left, right, "k", "t", "s", "last")
    assert joined.columns == ["id", "k", "t", "last"]
    morning = at("2026-01-05T09:00")
    assert {r["id"]: r["last"] for r in joined.collect()} == {
        0: morning, 1: at("2025-06-01T00:00"), 2: at("2026-01-05T11:00"), 3: None, 4: None, 5: None, 6: None, 7: morning}
