"""Delivery cleaning: normalise, de-duplicate, derive delay, label quality.

The cleaned delivery table is the base of the star schema, the KPIs and the
models. Steps, in order:

1. ``estatus`` and ``causa_retraso`` are trimmed and upper-cased (empty -> null).
2. Business-key de-duplication: per (viaje_id, cliente_id, orden_parada) keep
   the row with the smallest ``folio_entrega`` (deterministic, unlike
   ``dropDuplicates``). A window partitioned by the key: one shuffle; key
   groups hold one or two rows, so no group can be hot.
3. ``retraso_min`` = arrival minus estimate in minutes, one decimal, half away
   from zero; ``es_retraso`` = delay > 15.
4. ``calidad_dato``: NULO_LEGITIMO for cancelled, SIN_HORA_REAL without
   arrival, else OK.
5. Missing cause on an on-time delivery becomes NINGUNA.
6. IQR outlier flag on OK rows from exact, linearly interpolated quartiles.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake import config
from fleetlake.functions.columns import minutes_1dp, upper_trim

OK, NO_ARRIVAL, LEGIT_NULL = "OK", "SIN_HORA_REAL", "NULO_LEGITIMO"


def keep_first(df: DataFrame, keys, order_by: list[Column], flag: str | None = None) -> DataFrame:
    """Keep the first row per key in ``order_by`` order.

    With ``flag`` set, rows are kept and the column ``flag`` holds the
    1-based position within the key instead (for audits).
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    ranked = df.withColumn("_pos", F.row_number().over(w))
    if flag:
        return ranked.withColumnRenamed("_pos", flag)
    return ranked.where(F.col("_pos") == 1).drop("_pos")


def normalise_text(df: DataFrame) -> DataFrame:
    return (df.withColumn("estatus", upper_trim("estatus"))
              .withColumn("causa_retraso", upper_trim("causa_retraso")))


def business_key_rank(raw: DataFrame) -> DataFrame:
    """Raw deliveries with ``_dup_pos`` = position of the row within its business key."""
    return keep_first(raw, config.DELIVERY_BUSINESS_KEY,
                      [F.col("folio_entrega").asc(), F.col("_id").asc()], flag="_dup_pos")


def dedupe_deliveries(raw: DataFrame) -> DataFrame:
    """Deliveries kept by the business-key rule (no other change)."""
    return business_key_rank(raw).where(F.col("_dup_pos") == 1).drop("_dup_pos")


def with_delay(df: DataFrame) -> DataFrame:
    """Add ``retraso_min`` (1-dp minutes, null without arrival) and ``es_retraso``."""
    delay = minutes_1dp("hora_estimada_llegada", "hora_real_llegada")
    return (df.withColumn("retraso_min", delay)
              .withColumn("es_retraso",
                          F.when(F.col("retraso_min").isNull(), F.lit(None).cast("int"))
                           .otherwise((F.col("retraso_min") > config.LATE_THRESHOLD_MIN).cast("int"))))


def quality_label() -> Column:
    return (F.when(F.col("estatus") == "CANCELADA", F.lit(LEGIT_NULL))
             .when(F.col("hora_real_llegada").isNull(), F.lit(NO_ARRIVAL))
             .otherwise(F.lit(OK)))


def iqr_bounds(df: DataFrame, value: str = "retraso_min") -> DataFrame:
    """One-row frame with q1, q3 and the 1.5 IQR limits of ``value``.

    ``percentile`` is exact with linear interpolation. Its buffer holds one
    counter per distinct value and is combined map-side, so for delays with
    0.1-minute resolution the state is bounded by the value range, not by
    the row count.
    """
    return _iqr_limits(df.agg(F.percentile(F.col(value), [0.25, 0.75]).alias("_q")))


def _iqr_limits(quartiles: DataFrame) -> DataFrame:
    return (quartiles.select(F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("q3"))
             .withColumn("lower_bound", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1")))
             .withColumn("upper_bound", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))))


def _labelled(ranked: DataFrame) -> DataFrame:
    """Normalised, de-duplicated rows with delay, label and imputed cause (no IQR yet)."""
    return _label(ranked.where(F.col("_dup_pos") == 1).drop("_dup_pos"))


def _label(rows: DataFrame) -> DataFrame:
    df = with_delay(normalise_text(rows))
    df = df.withColumn("calidad_dato", quality_label())
    imputed = F.col("causa_retraso").isNull() & (F.col("es_retraso") == 0)
    return (df.withColumn("_cause_imputed", imputed)
              .withColumn("causa_retraso",
                          F.when(imputed, F.lit(config.NO_CAUSE)).otherwise(F.col("causa_retraso"))))


def labelled_deliveries(raw: DataFrame) -> DataFrame:
    """Cleaned deliveries without the outlier flag, for reports that do not need its limits."""
    return _labelled(business_key_rank(raw)).drop("_cause_imputed")


def clean_deliveries(raw: DataFrame, keep_audit_columns: bool = False) -> DataFrame:
    """Full cleaning of raw deliveries; one row per kept delivery, all columns plus
    ``retraso_min, es_retraso, calidad_dato, es_outlier_iqr``.

    The IQR limits come from a one-row aggregate joined back with a
    broadcast cross join (its size is one row by construction). It reads the
    few columns that keys and delays need, so full rows are shuffled once.
    """
    out = flag_outliers(_labelled(business_key_rank(raw)), iqr_bounds(ok_deliveries(raw)))
    return out if keep_audit_columns else out.drop("_cause_imputed")


def flag_outliers(df: DataFrame, bounds: DataFrame) -> DataFrame:
    """Add ``es_outlier_iqr`` to labelled rows: 1 outside the limits, 0 inside, null where the delay is not measured."""
    out = df.crossJoin(F.broadcast(bounds.select("lower_bound", "upper_bound")))
    outlier = ((F.col("retraso_min") < F.col("lower_bound")) | (F.col("retraso_min") > F.col("upper_bound")))
    out = out.withColumn("es_outlier_iqr",
                         F.when(F.col("calidad_dato") == OK, outlier.cast("int"))
                          .otherwise(F.lit(None).cast("int")))
    return out.drop("lower_bound", "upper_bound")


def refresh_clean(old: DataFrame, raw: DataFrame, since) -> DataFrame:
    """Bring a clean table up to date with the raw rows created or changed at or after ``since``.

    Only the business keys of such rows are cleaned again, both those they
    have and those they had; all other rows are taken over. The outlier limits
    are computed anew, so the flag may change on any row. The result equals
    cleaning all of ``raw``.
    """
    changed = raw.where((F.col("fecha_creacion") >= F.lit(since)) | (F.col("fecha_modificacion") >= F.lit(since)))
    keys = list(config.DELIVERY_BUSINESS_KEY)
    touched = changed.select(*keys).union(old.join(changed.select("_id"), "_id", "left_semi").select(*keys)).distinct()
    touched = touched.select(*[F.col(key).alias(f"_{key}") for key in keys])
    # A missing part of a key counts as a value of its own.
    same = reduce(Column.__and__, [F.col(key).eqNullSafe(F.col(f"_{key}")) for key in keys])
    again = labelled_deliveries(raw.join(touched, same, "left_semi"))
    rows = old.drop("es_outlier_iqr").join(touched, same, "left_anti").unionByName(again)
    return flag_outliers(rows, iqr_bounds(rows.where(F.col("calidad_dato") == OK)))


def ok_deliveries(raw: DataFrame) -> DataFrame:
    """Measurable deliveries: kept by the business-key rule, not cancelled, with arrival."""
    df = with_delay(normalise_text(dedupe_deliveries(raw)))
    return df.where((F.col("estatus").isNull() | (F.col("estatus") != "CANCELADA"))
                    & F.col("hora_real_llegada").isNotNull())


def cleaning_audit(raw: DataFrame) -> DataFrame:
    """One-row audit of a cleaning run.

    rows_in, duplicates_removed, rows_out, causes_imputed, label counts,
    n_outliers and the IQR limits. Rows are de-duplicated once and counted by
    label and delay; limits and counts both come from that small table.
    """
    cells = _label(business_key_rank(raw)).groupBy(
        (F.col("_dup_pos") == 1).alias("kept"), "calidad_dato", "_cause_imputed", "retraso_min").count()
    ok = F.col("kept") & (F.col("calidad_dato") == OK)
    quartiles = F.percentile(F.when(ok, F.col("retraso_min")), [0.25, 0.75], F.col("count"))
    bounds = _iqr_limits(cells.agg(quartiles.alias("_q")))

    def rows(condition: Column, name: str) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0)).alias(name)

    kept, label = F.col("kept"), F.col("calidad_dato")
    outlier = (F.col("retraso_min") < F.col("lower_bound")) | (F.col("retraso_min") > F.col("upper_bound"))
    counts = cells.crossJoin(F.broadcast(bounds)).agg(
        rows(F.lit(True), "rows_in"), rows(~kept, "duplicates_removed"), rows(kept, "rows_out"),
        rows(kept & F.col("_cause_imputed"), "causes_imputed"), rows(ok, "n_ok"),
        rows(kept & (label == NO_ARRIVAL), "n_sin_hora_real"), rows(kept & (label == LEGIT_NULL), "n_nulo_legitimo"),
        rows(ok & outlier, "n_outliers"))
    return (counts.crossJoin(bounds)
            .select("rows_in", "duplicates_removed", "rows_out", "causes_imputed", "n_ok",
                    "n_sin_hora_real", "n_nulo_legitimo", "n_outliers", "q1", "q3",
                    "lower_bound", "upper_bound"))


def audit_from_clean(clean: DataFrame, rows_in: DataFrame) -> DataFrame:
    """The cleaning audit from an already cleaned table (with ``_cause_imputed``) and the raw row count.

    Used after the clean table is written: one scan of the written table and
    a one-column count of the raw input, no second de-duplication.
    """
    bounds = iqr_bounds(clean.where(F.col("calidad_dato") == OK))
    agg = clean.agg(F.count(F.lit(1)).alias("rows_out"),
                    F.count_if(F.col("_cause_imputed")).alias("causes_imputed"),
                    F.count_if(F.col("calidad_dato") == OK).alias("n_ok"),
                    F.count_if(F.col("calidad_dato") == NO_ARRIVAL).alias("n_sin_hora_real"),
                    F.count_if(F.col("calidad_dato") == LEGIT_NULL).alias("n_nulo_legitimo"),
                    F.count_if(F.col("es_outlier_iqr") == 1).alias("n_outliers"))
    return (rows_in.crossJoin(agg).crossJoin(bounds)
            .withColumn("duplicates_removed", F.col("rows_in") - F.col("rows_out"))
            .select("rows_in", "duplicates_removed", "rows_out", "causes_imputed", "n_ok",
                    "n_sin_hora_real", "n_nulo_legitimo", "n_outliers", "q1", "q3",
                    "lower_bound", "upper_bound"))


def duplicate_key_groups(raw: DataFrame) -> DataFrame:
    """Business keys held by two or more rows, with sorted folios and surplus count.

    Aggregates per key (partial aggregation map-side); ``collect_list`` only
    ever holds the rows of one business key, which is a handful.
    """
    keys = list(config.DELIVERY_BUSINESS_KEY)
    return (raw.groupBy(*keys)
               .agg(F.count(F.lit(1)).alias("n"),
                    F.sort_array(F.collect_list("folio_entrega")).alias("folios"))
               .where(F.col("n") > 1)
               .withColumn("excedente", F.col("n") - 1))


def post_clean_checks(clean: DataFrame) -> DataFrame:
    """Assertions over a cleaned table as (check, ok, detail) rows."""
    keys = list(config.DELIVERY_BUSINESS_KEY)
    repeated = clean.groupBy(*keys).count().where(F.col("count") > 1).agg(F.count(F.lit(1)).alias("n"))
    labels = clean.agg(F.count_if(F.col("calidad_dato").isNull()).alias("n"))
    return (repeated.select(F.lit("sin_clave_repetida").alias("check"), (F.col("n") == 0).alias("ok"),
                            F.col("n").alias("detail"))
            .unionByName(labels.select(F.lit("etiquetas_completas").alias("check"),
                                       (F.col("n") == 0).alias("ok"), F.col("n").alias("detail"))))
