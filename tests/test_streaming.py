"""Streaming jobs: arrival order, restart from the checkpoint and replayed input."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetlake.operators import cleaning, operations
from fleetlake.sources.tables import read_table
from fleetlake.streaming import jobs
from oracle import rows_of_spark


def _stage(spark, src, dst, name, parts):
    """Append row subsets of a table to ``dst/<name>.parquet/``, one file each, as new arrivals."""
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(os.path.join(dst, f"{name}.parquet"))


def test_eta_stream_restart_and_replay(spark, small_dir, tmp_path):
    base = str(tmp_path / "tables")
    out = str(tmp_path / "eta")
    deliveries = read_table(spark, small_dir, "deliveries")
    incidents = read_table(spark, small_dir, "incidents")
    _stage(spark, small_dir, base, "deliveries", [deliveries])
    # incidents arrive in creation order, in two deliveries of files
    ordered = incidents.withColumn("_r", F.percent_rank().over(Window.orderBy("fecha_creacion", "_id")))
    first, second = ordered.where("_r < 0.5").drop("_r"), ordered.where("_r >= 0.5").drop("_r")
    _stage(spark, small_dir, base, "incidents", [first])
    jobs.recalculate_etas(spark, base, out)
    _stage(spark, small_dir, base, "incidents", [second])
    jobs.recalculate_etas(spark, base, out)
    expected = operations.eta_pairs(cleaning.dedupe_deliveries(deliveries), incidents)
    cols = ["entrega_id", "incidente_id", "viaje_id", "eta_anterior", "eta_nuevo", "minutos"]
    assert rows_of_spark(jobs.current_eta_pairs(spark, out).select(*cols)) == rows_of_spark(expected.select(*cols))
    # a replayed file with incidents already seen changes nothing
    _stage(spark, small_dir, base, "incidents", [first])
    jobs.recalculate_etas(spark, base, out)
    assert rows_of_spark(jobs.current_eta_pairs(spark, out).select(*cols)) == rows_of_spark(expected.select(*cols))


def test_incident_counter_restart_without_double_counting(spark, small_dir, tmp_path):
    base = str(tmp_path / "tables")
    out = str(tmp_path / "counter")
    events = read_table(spark, small_dir, "trip_events")
    a = events.where(F.col("fecha_creacion") < F.lit("2025-12-01").cast("timestamp"))
    b = events.where(F.col("fecha_creacion") >= F.lit("2025-12-01").cast("timestamp"))
    _stage(spark, small_dir, base, "trip_events", [a])
    jobs.count_incidents(spark, base, out)
    _stage(spark, small_dir, base, "trip_events", [b])
    got = jobs.count_incidents(spark, base, out)
    inc = events.where(F.col("tipo_evento") == "INCIDENTE").dropDuplicates(["_id"])
    want = inc.groupBy("viaje_id").agg(F.count(F.lit(1)).alias("total_incidentes"),
                                       F.max("fecha_hora").alias("ultimo_incidente"))
    assert rows_of_spark(got) == rows_of_spark(want.select("viaje_id", "total_incidentes", "ultimo_incidente"))


def test_weekly_stream_handles_late_smaller_folio(spark, small_dir, tmp_path):
    base = str(tmp_path / "tables")
    out = str(tmp_path / "weekly")
    d = read_table(spark, small_dir, "deliveries")
    # copies (folio ending in -D) arrive first, originals afterwards
    copies = d.where(F.col("folio_entrega").endswith("-D"))
    rest = d.where(~F.col("folio_entrega").endswith("-D"))
    _stage(spark, small_dir, base, "deliveries", [copies])
    jobs.weekly_late_rate(spark, base, out)
    _stage(spark, small_dir, base, "deliveries", [rest])
    got = jobs.weekly_late_rate(spark, base, out)
    from fleetlake.operators import analytics
    want = analytics.trend(cleaning.ok_deliveries(d), "SEMANA").select(
        F.col("periodo").alias("semana"), "entregas", "retrasadas", F.col("retraso_medio").alias("retraso_medio_min"),
        "pct_retrasadas")
    assert rows_of_spark(got) == rows_of_spark(want)


def test_ingest_keeps_every_event_when_the_newest_files_come_first(spark, small_dir, tmp_path):
    base, out = str(tmp_path / "tables"), str(tmp_path / "log")
    events = read_table(spark, small_dir, "trip_events")
    middle = F.lit("2025-12-01").cast("timestamp")
    newer, older = events.where(F.col("fecha_hora") >= middle), events.where(F.col("fecha_hora") < middle)
    _stage(spark, small_dir, base, "trip_events", [newer, newer.limit(20)])
    jobs.ingest_trip_events(spark, base, out, max_files=1)
    _stage(spark, small_dir, base, "trip_events", [older, newer])
    got = jobs.ingest_trip_events(spark, base, out, max_files=1)
    assert rows_of_spark(got) == rows_of_spark(events.dropDuplicates(["_id"]).select(*got.columns))
    assert got.count() == events.select("_id").distinct().count()


def test_eta_events_are_not_repeated_when_a_second_incident_comes_later(spark, small_dir, tmp_path):
    base, out = str(tmp_path / "tables"), str(tmp_path / "eta")
    incidents = read_table(spark, small_dir, "incidents")
    _stage(spark, small_dir, base, "deliveries", [read_table(spark, small_dir, "deliveries")])
    order = F.row_number().over(Window.partitionBy("viaje_id").orderBy("fecha_hora_inicio", "_id"))
    numbered = incidents.withColumn("_r", order)
    for part in (numbered.where("_r = 1"), numbered.where("_r > 1")):
        _stage(spark, small_dir, base, "incidents", [part.drop("_r")])
        jobs.recalculate_etas(spark, base, out)
    assert spark.read.parquet(f"{out}/eventos").count() == jobs.current_eta_pairs(spark, out).count()
