"""Column profiles and the merge of recomputed vehicle columns."""

import datetime as dt

from pyspark.sql import functions as F

from fleetlake.operators import profiling, quality
from fleetlake.plans import quality as quality_jobs
from fleetlake.sources.published import area_of


def test_profiles_compare_whole_values(spark):
    at = dt.datetime(2026, 1, 5, 8, 0, 0)
    rows = [(i, f"n{i}", [at + dt.timedelta(microseconds=i % 9)], None, "same") for i in range(6000)] + [(None, None, None, None, "same")]
    df = spark.createDataFrame(rows, "number int, name string, times array<timestamp>, nothing string, constant string")
    exact = {r["columna"]: r for r in profiling.column_profile(df).collect()}
    found = {name: (row["no_nulos"], row["nulos"], row["distintos"], row["hallazgo"]) for name, row in exact.items()}
    assert found == {"number": (6000, 1, 6000, "IDENTIFICADOR"), "name": (6000, 1, 6000, "IDENTIFICADOR"),
                     "times": (6000, 1, 9, None), "nothing": (0, 6001, 0, "VACIA"), "constant": (6001, 0, 1, "CONSTANTE")}
    near = {r["columna"]: r for r in profiling.column_profile(df, approximate=True).collect()}
    for name, row in exact.items():
        assert near[name]["no_nulos"] == row["no_nulos"]
        assert abs(near[name]["distintos"] - row["distintos"]) <= (0.05 * row["distintos"] if row["distintos"] > 4096 else 0)


def test_profile_without_rows(spark):
    empty = spark.createDataFrame([], "a int, b string")
    for approximate in (False, True):
        assert {r["columna"]: r["hallazgo"] for r in profiling.column_profile(empty, approximate).collect()} == {"a": "VACIA", "b": "VACIA"}


def test_merge_adds_columns_and_leaves_others(spark):
    changed = dt.datetime(2026, 1, 1)
    base = spark.createDataFrame([("a", 1, "x", changed), ("b", 2, "y", changed), ("c", 3, "z", changed)],
                                 "_id string, km int, note string, fecha_modificacion timestamp")
    updates = spark.createDataFrame([("a", 5, None), ("b", 2, None)], "_id string, km int, last date")
    merged = {r["_id"]: r for r in quality.merge_by_key(base, updates).collect()}
    assert [merged[i]["km"] for i in "abc"] == [5, 2, 3] and merged["a"]["last"] is None and merged["a"]["note"] == "x"
    assert [merged[i]["fecha_modificacion"] == changed for i in "abc"] == [False, True, True]


def test_reconciled_vehicles_hold_all_recomputed_columns(spark, small_dir):
    result = quality_jobs.fleet_reconciliation(spark, small_dir)
    merged = area_of(spark, "fleet_reconciliation", small_dir).read("vehicles")
    before = spark.read.parquet(f"{small_dir}/vehicles.parquet")
    assert set(merged.columns) == set(before.columns) | set(result.columns)
    assert merged.select(*result.columns).exceptAll(result).count() == 0
    assert merged.select("_id", "placa").exceptAll(before.select("_id", "placa")).count() == 0
    assert merged.where(F.col("fecha_ultimo_mantenimiento").isNotNull()).count() > 0
