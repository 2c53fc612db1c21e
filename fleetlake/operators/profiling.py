"""Profiling of the delivery table and of the delay target.

Statistics of many columns come from a single aggregation and are unpivoted
with ``stack``. Exact distinct counts group digests of the values instead, as
counting several columns in one aggregation copies whole rows for each of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

from fleetlake import config
from fleetlake.functions.columns import (
    bias_corrected_kurtosis,
    bias_corrected_skew,
    upper_trim,
    weekday0,
)
from fleetlake.sources.sinks import TIMESTAMP_FORMAT

FREE_TEXT_COLUMNS = ("observaciones",)


def _is_nested(dtype) -> bool:
    return isinstance(dtype, (StructType, ArrayType, MapType))


def _comparable(df: DataFrame, name: str) -> Column:
    """Column value comparable by full content (nested values as JSON text with all digits of their times)."""
    nested = _is_nested(df.schema[name].dataType)
    return F.to_json(F.col(name), {"timestampFormat": TIMESTAMP_FORMAT}) if nested else F.col(name)


def column_class(df: DataFrame, name: str) -> str:
    if _is_nested(df.schema[name].dataType):
        return "SEMI_ESTRUCTURADA"
    if name in FREE_TEXT_COLUMNS:
        return "NO_ESTRUCTURADA"
    return "ESTRUCTURADA"


def _finding(distinct: Column, non_null: Column) -> Column:
    card = F.when(non_null > 0, distinct / non_null)
    return (F.when(non_null == 0, "VACIA").when(distinct == 1, "CONSTANTE").when(card > 0.95, "IDENTIFICADOR"))


def _estimated_distinct(value: Column) -> Column:
    """Distinct non-null values from a theta sketch: exact below 4,096, beyond that within 5 % in 99 of 100 cases."""
    hashed = F.when(value.isNotNull(), F.xxhash64(value))
    return F.coalesce(F.theta_sketch_estimate(F.theta_sketch_agg(hashed)), F.lit(0)).cast("long")


def column_profile(df: DataFrame, approximate: bool = False) -> DataFrame:
    """One row per top-level column: non-null, nulls, distinct values, cardinality and finding.

    Exact counts are taken over digests of 128 bits, one small row for each
    value, in one pass; full rows and long texts are never shuffled. With
    ``approximate`` all columns are counted by sketches, without a shuffle of values.
    """
    if approximate:
        counts = [F.count(F.lit(1)).alias("_rows")]
        for i, c in enumerate(df.columns):
            counts += [F.count(F.col(c)).alias(f"_n{i}"), _estimated_distinct(_comparable(df, c)).alias(f"_d{i}")]
        one = df.agg(*counts)
        stack = ", ".join(f"'{c}', '{column_class(df, c)}', _n{i}, _d{i}" for i, c in enumerate(df.columns))
        long = one.selectExpr("_rows", f"stack({len(df.columns)}, {stack}) AS (columna, clase, no_nulos, distintos)")
    else:
        values = [_comparable(df, c) for c in df.columns]
        digests = [part for i, v in enumerate(values) for part in (
            F.lit(i), F.when(v.isNotNull(), F.xxhash64(v)), F.when(v.isNotNull(), F.xxhash64(F.lit("second"), v)))]
        cells = df.select(F.stack(F.lit(len(values)), *digests).alias("_column", "_first", "_second"))
        cells = cells.groupBy("_column", "_first", "_second").agg(F.count(F.lit(1)).alias("_n")).groupBy("_column").agg(
            F.sum("_n").alias("_rows"), F.sum(F.when(F.col("_first").isNotNull(), F.col("_n"))).alias("no_nulos"),
            F.count("_first").alias("distintos"))
        names = df.sparkSession.createDataFrame([(i, c, column_class(df, c)) for i, c in enumerate(df.columns)],
                                                "_column int, columna string, clase string")
        long = names.join(cells, "_column", "left").na.fill(0, ["_rows", "no_nulos", "distintos"])
    long = long.select(
        "columna", "clase", F.col("no_nulos").cast("long"), (F.col("_rows") - F.col("no_nulos")).alias("nulos"),
        F.try_divide(100.0 * (F.col("_rows") - F.col("no_nulos")), F.col("_rows")).alias("pct_nulos"),
        F.col("distintos").cast("long"),
        F.when(F.col("no_nulos") > 0, F.col("distintos") / F.col("no_nulos")).alias("cardinalidad"))
    return long.withColumn("hallazgo", _finding(F.col("distintos"), F.col("no_nulos")))


def numeric_describe(df: DataFrame, measures: list[str]) -> DataFrame:
    """Exact count, mean, sample std, min, quartiles (linear interpolation) and max per measure."""
    aggs = []
    for i, m in enumerate(measures):
        aggs += [F.count(m).alias(f"_n{i}"), F.avg(m).alias(f"_a{i}"), F.stddev_samp(m).alias(f"_s{i}"),
                 F.min(F.col(m).cast("double")).alias(f"_mi{i}"), F.max(F.col(m).cast("double")).alias(f"_ma{i}"),
                 F.percentile(F.col(m), [0.25, 0.5, 0.75]).alias(f"_q{i}")]
    one = df.agg(*aggs)
    stack = ", ".join(f"'{m}', _n{i}, _a{i}, _s{i}, _mi{i}, _q{i}[0], _q{i}[1], _q{i}[2], _ma{i}"
                      for i, m in enumerate(measures))
    return one.selectExpr(
        f"stack({len(measures)}, {stack}) AS (variable, n, media, desviacion, minimo, p25, p50, p75, maximo)")


def category_frequencies(df: DataFrame, max_distinct: int = 12) -> DataFrame:
    """Frequencies of every string column with 1..``max_distinct`` distinct non-null values.

    Sketches, which are exact for so few values, choose the columns, so that
    ids, folios and notes are never shuffled.
    """
    strings = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    distinct = df.agg(*[_estimated_distinct(F.col(c)).alias(c) for c in strings]).first()
    candidates = [c for c in strings if 1 <= distinct[c] <= max_distinct]
    rows = df.agg(F.count(F.lit(1)).alias("_rows"))
    if not candidates:
        return df.sparkSession.createDataFrame([], "columna string, valor string, n bigint, pct double")
    stack = ", ".join(f"'{c}', `{c}`" for c in candidates)
    long = df.selectExpr(f"stack({len(candidates)}, {stack}) AS (columna, valor)").where(F.col("valor").isNotNull())
    counts = long.groupBy("columna", "valor").agg(F.count(F.lit(1)).alias("n"))
    return counts.crossJoin(F.broadcast(rows)).select(
        "columna", "valor", "n", (100.0 * F.col("n") / F.col("_rows")).alias("pct"))


def nulls_by_status(df: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    g = df.groupBy(upper_trim("estatus").alias("estatus")).agg(
        F.count(F.lit(1)).alias("filas"), *[F.count_if(F.col(f).isNull()).alias(f"_n{i}") for i, f in enumerate(fields)])
    stack = ", ".join(f"'{f}', _n{i}" for i, f in enumerate(fields))
    long = g.selectExpr("estatus", "filas", f"stack({len(fields)}, {stack}) AS (campo, nulos)")
    return long.select("estatus", "campo", "nulos", "filas", (100.0 * F.col("nulos") / F.col("filas")).alias("pct"))


def distribution_moments(delays: DataFrame, col: str = "retraso_min") -> DataFrame:
    x = F.col(col)
    one = delays.agg(F.count(x).alias("n"), F.avg(x).alias("media"), F.median(x).alias("mediana"),
                     F.stddev_samp(x).alias("desviacion"), F.min(x).alias("minimo"), F.max(x).alias("maximo"),
                     F.skewness(x).alias("_g1"), F.kurtosis(x).alias("_g2"),
                     F.percentile(x, [0.25, 0.75]).alias("_q"))
    one = (one.withColumn("asimetria", bias_corrected_skew("n", "_g1"))
              .withColumn("curtosis", bias_corrected_kurtosis("n", "_g2"))
              .withColumn("q1", F.col("_q")[0]).withColumn("q3", F.col("_q")[1])
              .withColumn("limite_inferior", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1")))
              .withColumn("limite_superior", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))))
    bounds = one.select("limite_inferior", "limite_superior")
    out = delays.crossJoin(F.broadcast(bounds)).agg(
        (100.0 * F.avg(((x < F.col("limite_inferior")) | (x > F.col("limite_superior"))).cast("double")))
        .alias("pct_atipicos"))
    return one.crossJoin(out).select("n", "media", "mediana", "desviacion", "minimo", "maximo", "asimetria",
                                     "curtosis", "q1", "q3", "limite_inferior", "limite_superior", "pct_atipicos")


def delay_bands(delays: DataFrame, col: str = "retraso_min") -> DataFrame:
    """Counts in the six right-closed delay bands; every band listed."""
    x = F.col(col)
    aggs = [F.count(x).alias("_total")]
    for i, (_, lo, hi) in enumerate(config.DELAY_BANDS):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (x > lo)
        if hi is not None:
            cond = cond & (x <= hi)
        aggs.append(F.count_if(x.isNotNull() & cond).alias(f"_b{i}"))
    one = delays.agg(*aggs)
    stack = ", ".join(f"'{label}', {i + 1}, _b{i}" for i, (label, _, _) in enumerate(config.DELAY_BANDS))
    long = one.selectExpr("_total", f"stack({len(config.DELAY_BANDS)}, {stack}) AS (banda, orden, n)")
    return long.select("banda", F.col("orden").cast("int"), "n",
                       F.when(F.col("_total") > 0, 100.0 * F.col("n") / F.col("_total")).alias("pct"))


def class_balance(delays: DataFrame, col: str = "retraso_min") -> DataFrame:
    x = F.col(col)
    one = delays.agg(F.count_if(x.isNotNull() & (x <= config.LATE_THRESHOLD_MIN)).alias("n0"),
                     F.count_if(x > config.LATE_THRESHOLD_MIN).alias("n1"))
    one = one.withColumn("_tot", F.col("n0") + F.col("n1")).withColumn(
        "razon_desbalance", F.greatest("n0", "n1") / F.greatest(F.least("n0", "n1"), F.lit(1)))
    long = one.selectExpr("_tot", "razon_desbalance", "stack(2, 0, n0, 1, n1) AS (es_retraso, n)")
    return long.select(F.col("es_retraso").cast("int"), "n",
                       F.when(F.col("_tot") > 0, 100.0 * F.col("n") / F.col("_tot")).alias("pct"),
                       F.col("razon_desbalance").cast("double"))


def delay_by_dimension(ok: DataFrame) -> DataFrame:
    dims = (("HORA", F.hour("hora_estimada_llegada")), ("DIA", weekday0("fecha")), ("PARADA", F.col("orden_parada")))
    parts = []
    for name, expr in dims:
        g = ok.groupBy(expr.cast("int").alias("valor")).agg(
            F.count(F.lit(1)).alias("n"), F.avg("retraso_min").alias("retraso_medio"),
            (100.0 * F.avg((F.col("retraso_min") > config.LATE_THRESHOLD_MIN).cast("double"))).alias("pct_retrasadas"))
        parts.append(g.where(F.col("valor").isNotNull()).select(F.lit(name).alias("dimension"), "valor", "n",
                                                                 "retraso_medio", "pct_retrasadas"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def stratified_means(ok: DataFrame, routes: DataFrame, min_rows: int = 200) -> DataFrame:
    r = routes.select(F.col("_id").alias("ruta_id"),
                      F.when(F.col("paradas").isNull(), F.lit(0)).otherwise(F.size("paradas")).cast("int")
                      .alias("numero_paradas"))
    strata = ok.join(r, "ruta_id", "inner").groupBy("numero_paradas", "orden_parada").agg(
        F.count(F.lit(1)).alias("n"), F.avg("retraso_min").alias("retraso_medio"))
    strata = strata.withColumn("_tot", F.sum("n").over(Window.partitionBy("numero_paradas")))
    return strata.where(F.col("_tot") >= min_rows).select("numero_paradas", "orden_parada", "n", "retraso_medio")


def correlations_with(df: DataFrame, target: str, variables: list[str]) -> DataFrame:
    """Pearson r of each variable with ``target`` over pairwise-complete rows, ranked by |r|."""
    aggs = []
    for i, v in enumerate(variables):
        aggs += [F.corr(F.col(v).cast("double"), F.col(target)).alias(f"_r{i}"),
                 F.count_if(F.col(v).isNotNull() & F.col(target).isNotNull()).alias(f"_n{i}")]
    one = df.agg(*aggs)
    stack = ", ".join(f"'{v}', _r{i}, _n{i}" for i, v in enumerate(variables))
    long = one.selectExpr(f"stack({len(variables)}, {stack}) AS (variable, r, n)")
    long = long.withColumn("r", F.when(~F.isnan("r"), F.col("r")))
    # |r| is compared at 12 decimals so values equal up to float noise tie and fall back to the name
    w = Window.orderBy(F.round(F.abs("r"), 12).desc_nulls_last(), F.col("variable"))
    return long.withColumn("rango", F.row_number().over(w).cast("int"))


def redundant_pairs(df: DataFrame, variables: list[str], threshold: float = 0.80) -> DataFrame:
    names = sorted(variables)
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i + 1:]]
    complete = df.dropna(subset=names)
    one = complete.agg(*[F.corr(F.col(a).cast("double"), F.col(b).cast("double")).alias(f"_p{i}")
                         for i, (a, b) in enumerate(pairs)])
    stack = ", ".join(f"'{a}', '{b}', _p{i}" for i, (a, b) in enumerate(pairs))
    long = one.selectExpr(f"stack({len(pairs)}, {stack}) AS (variable_a, variable_b, r)")
    return long.where(~F.isnan("r") & (F.abs("r") >= threshold))


def approx_quantiles(ok: DataFrame, probs=(0.05, 0.25, 0.50, 0.75, 0.95), accuracy: int = 10000) -> DataFrame:
    """Greenwald-Khanna quantiles (rank error about 1/accuracy of n) with the exact count."""
    one = ok.agg(F.percentile_approx("retraso_min", list(probs), accuracy).alias("_v"),
                 F.count("retraso_min").alias("n"))
    long = one.select("n", F.posexplode("_v").alias("_i", "valor"))
    p = F.array(*[F.lit(float(x)) for x in probs])
    return long.select(F.element_at(p, F.col("_i") + 1).alias("p"), F.col("valor").cast("double"), "n")

