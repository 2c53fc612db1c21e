"""Structured Streaming jobs over the tracking log, incidents and deliveries.

All jobs read with the declared schema, checkpoint under the run folder and
use ``availableNow`` triggers, so a stopped job restarted with the same
checkpoint continues where it stopped. Sinks are either the exactly-once
file sink or ``foreachBatch`` writers that overwrite a folder named after
the batch id, which makes a replayed batch rewrite the same output instead
of adding to it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from fleetlake import config
from fleetlake.operators import operations
from fleetlake.sources.schemas import SCHEMAS
from fleetlake.sources.sinks import path_exists
from fleetlake.sources.tables import read_table, table_path

def _is_dir(spark: SparkSession, path: str) -> bool:
    try:
        jvm = spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        return fs.getFileStatus(p).isDirectory()
    except Exception:
        import os
        return os.path.isdir(path)


def read_stream(spark: SparkSession, base_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """A table as a file stream with its declared schema.

    A table stored as a folder is streamed directly; a single-file table is
    streamed from its parent folder with a file-name filter.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    path = table_path(base_dir, name)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def _run(writer: DataStreamWriter, spark: SparkSession) -> None:
    """Run a stream to its end, with state on the executors' disks unless the session names another store.

    State grows with the deliveries, and by default all of it is kept in memory.
    """
    own_choice = spark.conf.get(STATE_STORE, None) is not None
    if not own_choice:
        spark.conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        query = writer.start()
    finally:
        if not own_choice:
            spark.conf.unset(STATE_STORE)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def latest_per_key(df: DataFrame, keys: list[str], batch_col: str = "batch_id") -> DataFrame:
    """Rows of the newest batch that wrote each key."""
    w = Window.partitionBy(*keys)
    return df.withColumn("_max", F.max(batch_col).over(w)).where(F.col(batch_col) == F.col("_max")).drop("_max")


# ---------------------------------------------------------------- tracking log ingest

def written_events(spark: SparkSession, out: str, before: int | None = None) -> DataFrame:
    """The log written so far, or only by batches before ``before``; columns ``batch_id`` and ``fecha_evento`` added."""
    path = f"{out}/log"
    schema = f"{SCHEMAS['trip_events'].toDDL()}, batch_id bigint, fecha_evento date"
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    log = spark.read.schema(schema).parquet(path)
    return log if before is None else log.where(F.col("batch_id") < before)


def _append_new_events(spark: SparkSession, base_dir: str, out: str, max_files: int | None) -> None:
    """Stream the tracking log into ``out``/log, each event once, whatever order the files and events come in.

    A batch looks for its ids only among the written events of the dates it
    touches; copies of an event share its time. It writes a folder named after
    itself, so a replayed batch rewrites the same rows.
    """
    def write_new(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        events = batch.dropDuplicates(["_id"]).withColumn("fecha_evento", F.to_date("fecha_hora")).persist()
        # One value per calendar day, so that only those partitions of the log are read.
        days = [row[0] for row in events.select("fecha_evento").distinct().collect()]
        known = written_events(session, out, batch_id).where(F.col("fecha_evento").isin([d for d in days if d])
                                                             | F.col("fecha_evento").isNull())
        fresh = events.join(known.select("_id"), "_id", "left_anti").select(*events.columns)
        fresh.write.mode("overwrite").partitionBy("fecha_evento").parquet(f"{out}/log/batch_id={batch_id}")
        events.unpersist()

    _run(read_stream(spark, base_dir, "trip_events", max_files).writeStream.foreachBatch(write_new)
         .option("checkpointLocation", f"{out}/_checkpoint").trigger(availableNow=True), spark)


def ingest_trip_events(spark: SparkSession, base_dir: str, out: str, max_files: int | None = None) -> DataFrame:
    """The tracking log without redelivered copies, written by batch and event date; late events are kept."""
    _append_new_events(spark, base_dir, out, max_files)
    return written_events(spark, out).select(*SCHEMAS["trip_events"].fieldNames())


# ---------------------------------------------------------------- incident counters

def count_incidents(spark: SparkSession, base_dir: str, out: str, max_files: int | None = None) -> DataFrame:
    """Per-trip incident counters from the stream; redelivered, replayed and late events count once."""
    _append_new_events(spark, base_dir, out, max_files)
    return incident_counters(spark, out)


def incident_counters(spark: SparkSession, out: str) -> DataFrame:
    incidents = written_events(spark, out).where(F.col("tipo_evento") == "INCIDENTE")
    return incidents.groupBy("viaje_id").agg(F.count(F.lit(1)).alias("total_incidentes"),
                                             F.max("fecha_hora").alias("ultimo_incidente"))


# ---------------------------------------------------------------- ETA recalculation

TRIP_INCIDENTS_SCHEMA = "viaje_id string, incidente_id string, fecha_hora_inicio timestamp, micros long"
TRIP_STATE_SCHEMA = ("ids array<string>, starts array<timestamp>, micros array<bigint>, "
                     "modified array<timestamp>")


def _merge_trip_incidents(key, batches, state):
    """Keep the incidents of one trip (newest version per id); emit the full list when it changed."""
    import pandas as pd

    known = {}
    if state.exists:
        ids, starts, micros, modified = state.get
        known = {i: (s, u, m) for i, s, u, m in zip(ids, starts, micros, modified)}
    changed = False
    for pdf in batches:
        for rec in pdf.itertuples(index=False):
            old = known.get(rec.incidente_id)
            new = (rec.fecha_hora_inicio, int(rec.micros), rec.fecha_modificacion)
            if old is None or (new[2] is not None and (old[2] is None or new[2] > old[2]) and new != old):
                known[rec.incidente_id] = new
                changed = True
    if not changed:
        return
    ids = sorted(known)
    state.update((ids, [known[i][0] for i in ids], [known[i][1] for i in ids], [known[i][2] for i in ids]))
    yield pd.DataFrame({"viaje_id": [key[0]] * len(ids), "incidente_id": ids,
                        "fecha_hora_inicio": [known[i][0] for i in ids], "micros": [known[i][1] for i in ids]})


def recalculate_etas(spark: SparkSession, base_dir: str, out: str, max_files: int | None = None) -> DataFrame:
    """ETA pairs from incidents read as a stream against the static delivery table.

    Incidents are keyed by trip in a stateful operator that keeps each
    trip's incidents (a handful per trip; newest version per id, so a
    replayed incident changes nothing) and emits a trip's full list only
    when it changed. Each micro-batch recomputes the pairs of those trips,
    so an incident arriving after a later-starting one still takes its
    place, and writes them to a folder named after the batch; the current
    pairs of a trip are those of the newest batch that touched it (adding an
    incident never removes another incident's pairs).
    """
    from pyspark.sql.streaming.state import GroupStateTimeout

    from fleetlake.operators import cleaning

    # De-duplicated once for all micro-batches, with the few columns they need, in order of the trip.
    planned = f"{out}/entregas/{uuid.uuid4().hex}"
    (cleaning.dedupe_deliveries(read_table(spark, base_dir, "deliveries")).select(*operations.ETA_DELIVERY_COLUMNS)
     .repartitionByRange("viaje_id", "_id").sortWithinPartitions("viaje_id").write.parquet(planned))
    kept = spark.read.parquet(planned)
    inc = read_stream(spark, base_dir, "incidents", max_files)
    measured = F.unix_micros("fecha_hora_fin") - F.unix_micros("fecha_hora_inicio")
    estimated = F.round(F.col("tiempo_perdido_estimado_min") * 60_000_000).cast("long")
    prepared = inc.where(F.col("viaje_id").isNotNull()).select(
        "viaje_id", F.col("_id").alias("incidente_id"), "fecha_hora_inicio", "fecha_modificacion",
        F.when(F.col("fecha_hora_fin").isNotNull(), measured).otherwise(estimated).alias("micros")).where(
        F.col("micros").isNotNull())
    lists = prepared.groupBy("viaje_id").applyInPandasWithState(
        _merge_trip_incidents, TRIP_INCIDENTS_SCHEMA, TRIP_STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout)

    def process(batch: DataFrame, batch_id: int) -> None:
        touched = batch.select("viaje_id").distinct()
        pairs = operations.eta_pairs_from(kept.join(touched, "viaje_id", "left_semi"),
                                          batch.withColumnRenamed("micros", "_us"))
        pairs = pairs.persist()
        known = current_eta_pairs(batch.sparkSession, out, batch_id)
        same = ["entrega_id", "incidente_id", "eta_nuevo"]
        changed = pairs.join(known.select(*same), same, "left_anti").select(*pairs.columns)
        # Only new or moved estimates are events; the other pairs of the trip were announced before.
        pairs.write.mode("overwrite").parquet(f"{out}/pares/batch_id={batch_id}")
        operations.eta_events(changed).write.mode("overwrite").parquet(f"{out}/eventos/batch_id={batch_id}")

    q = (lists.writeStream.outputMode("update").foreachBatch(process)
              .option("checkpointLocation", f"{out}/_checkpoint").trigger(availableNow=True))
    _run(q, spark)
    return current_eta_pairs(spark, out)


PAIR_SCHEMA = ("entrega_id string, incidente_id string, viaje_id string, eta_anterior timestamp, "
               "eta_nuevo timestamp, minutos double")


def current_eta_pairs(spark: SparkSession, out: str, before: int | None = None) -> DataFrame:
    """The pairs of the newest batch that touched each trip, of all batches or those before ``before``."""
    path = f"{out}/pares"
    if not path_exists(spark, path):
        return spark.createDataFrame([], PAIR_SCHEMA)
    pairs = spark.read.schema(f"{PAIR_SCHEMA}, batch_id bigint").parquet(path)
    return latest_per_key(pairs if before is None else pairs.where(F.col("batch_id") < before),
                          ["viaje_id"]).drop("batch_id")


# ---------------------------------------------------------------- weekly late rate

def weekly_late_rate(spark: SparkSession, base_dir: str, out: str, max_files: int | None = None) -> DataFrame:
    """Weekly OK volume, late count and mean delay from deliveries read as a stream.

    The business-key rule runs as a native streaming aggregation: per key
    the minimum of (folio, week, flags, delay) is the kept row, so a copy
    with a smaller folio that arrives later replaces the earlier winner.
    In update mode each micro-batch writes the keys whose winner changed to
    a folder named after the batch (a replay rewrites the same folder); the
    weekly table aggregates the newest winner of every key.
    """
    from fleetlake.functions.columns import minutes_1dp, upper_trim

    d = read_stream(spark, base_dir, "deliveries", max_files)
    delay = minutes_1dp("hora_estimada_llegada", "hora_real_llegada")
    ok = ((~F.coalesce(upper_trim("estatus") == "CANCELADA", F.lit(False)))
          & F.col("hora_real_llegada").isNotNull())
    keys = list(config.DELIVERY_BUSINESS_KEY)
    row = F.struct(F.col("folio_entrega"), F.col("_id"),
                   F.to_date(F.date_trunc("week", F.col("fecha"))).alias("semana"),
                   ok.cast("int").alias("ok"),
                   (ok & (delay > config.LATE_THRESHOLD_MIN)).cast("int").alias("retrasada"),
                   F.when(ok, delay).alias("retraso"))
    winners = d.groupBy(*keys).agg(F.min(row).alias("w"))

    def write_winners(batch: DataFrame, batch_id: int) -> None:
        batch.select(*keys, "w.*").write.mode("overwrite").parquet(f"{out}/ganadores/batch_id={batch_id}")

    q = (winners.writeStream.outputMode("update").foreachBatch(write_winners)
                .option("checkpointLocation", f"{out}/_checkpoint").trigger(availableNow=True))
    _run(q, spark)
    return weekly_table(spark, out)


def weekly_table(spark: SparkSession, out: str) -> DataFrame:
    keys = list(config.DELIVERY_BUSINESS_KEY)
    g = spark.read.parquet(f"{out}/ganadores")
    current = g.groupBy(*keys).agg(F.max_by(F.struct("semana", "ok", "retrasada", "retraso"), "batch_id").alias("w"))
    ok = current.select("w.*").where(F.col("ok") == 1)
    agg = ok.groupBy("semana").agg(F.count(F.lit(1)).alias("entregas"),
                                   F.sum("retrasada").cast("long").alias("retrasadas"),
                                   F.avg("retraso").alias("retraso_medio_min"))
    return agg.withColumn("pct_retrasadas", 100.0 * F.col("retrasadas") / F.col("entregas"))
