"""Typed CSV round trips, refreshing a clean table, and component loadings."""

import datetime as dt
import random

from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from fleetlake.operators import cleaning
from fleetlake.sources import sinks
from fleetlake.sources.schemas import DELIVERIES
from fleetlake.sources.sinks import flatten_nested_to_json, write_csv
from fleetlake.sources.typed_csv import read_typed_csv

# Made-up texts that CSV readers tend to change.
AWKWARD = [None, "", " ", " outer blanks ", 'a "quoted" word', '"', '""', "\\", "back\\slash\\", "comma, semicolon;", "two\nlines", "carriage\rreturn",
           "both\r\nends", "\n", "ñandú 日本  ", "007", "1.50", "true", "null", "NaN", "2026-01-01", "#comment", "\ttab\t", "'", "﻿mark"]


def test_texts_and_nested_values_survive_csv(spark, tmp_path):
    at = dt.datetime(2026, 1, 5, 8, 0, 0, 123456)
    rows = [(i, text, [text, None], [] if i % 2 else None, at, i / 7) for i, text in enumerate(AWKWARD)]
    df = spark.createDataFrame(rows, "id int, text string, texts array<string>, none array<string>, at timestamp, value double")
    write_csv(flatten_nested_to_json(df), str(tmp_path / "csv"))
    read = read_typed_csv(spark, str(tmp_path / "csv"), df.schema)
    assert sorted(map(tuple, read.select(*df.columns).collect())) == sorted(map(tuple, df.collect()))
    assert read.where("not legible").count() == 0


def test_csv_files_stay_small_however_many_rows_a_task_writes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sinks, "CSV_FILE_ROWS", 10)
    df = spark.range(35).select("id", F.lit("two\nlines").alias("text")).coalesce(1)
    write_csv(df, str(tmp_path / "csv"))
    read = read_typed_csv(spark, str(tmp_path / "csv"), df.schema)
    assert read.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0] == 10
    assert sorted(map(tuple, read.select("id", "text").collect())) == sorted(map(tuple, df.collect()))


def test_records_that_do_not_fit_are_kept_apart(spark, tmp_path):
    df = spark.createDataFrame([("a", "1", "x"), ("b", "one", "y"), ("c", "1.5", ""), ("d", None, None)], "id string, n string, t string")
    write_csv(df, str(tmp_path / "csv"))
    declared = StructType.fromDDL("id string, n int, t string")
    read = {r["id"]: r for r in read_typed_csv(spark, str(tmp_path / "csv"), declared, always=("id",)).collect()}
    assert {k: (r["n"], r["t"], r["legible"], r["columna_invalida"]) for k, r in read.items()} == {
        "a": (1, "x", True, None), "b": (None, None, False, "n"), "c": (None, None, False, "n"), "d": (None, None, True, None)}
    assert read["b"]["original"] == '{"id":"b","n":"one","t":"y"}'


def test_refresh_follows_changed_keys_and_smaller_folios(spark):
    old_time, new_time = dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1)

    def row(_id, folio, trip, late, created=old_time, changed=None):
        values = {"_id": _id, "folio_entrega": folio, "viaje_id": trip, "cliente_id": "c", "orden_parada": 1, "estatus": "ENTREGADA",
                  "hora_estimada_llegada": old_time, "hora_real_llegada": old_time + dt.timedelta(minutes=late),
                  "fecha_creacion": created, "fecha_modificacion": changed}
        return tuple(values.get(name) for name in DELIVERIES.names)

    before = [row("a", "F2", "t1", 1), row("b", "F3", "t2", 2), row("c", "F4", None, 3), row("d", "F5", "t4", 4), row("e", "F6", "t5", 5)]
    after = [before[0], row("a2", "F1", "t1", 9, new_time), row("b", "F3", "t9", 2, old_time, new_time), before[2],
             row("c2", "F9", None, 7, new_time), before[3], row("e", "F6", "t5", 900, old_time, new_time)]
    load = cleaning.clean_deliveries(spark.createDataFrame(before, DELIVERIES))
    raw = spark.createDataFrame(after, DELIVERIES)
    got, want = cleaning.refresh_clean(load, raw, new_time), cleaning.clean_deliveries(raw)
    assert sorted(map(str, got.select(*want.columns).collect())) == sorted(map(str, want.collect()))
    assert {r["_id"] for r in got.collect()} == {"a2", "b", "c", "d", "e"}
