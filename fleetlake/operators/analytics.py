"""Analytical aggregations over the cleaned deliveries and the fleet tables.

Pattern used throughout: aggregate first (partial + final hash aggregation,
so a hot key costs one partial row per input partition), then rank, window
or pivot the small aggregate. Windows without a partition key only ever run
over such aggregates (causes, periods, day-part cells, routes), never over
fact-sized data. Top-k results are ``orderBy().limit()`` which Spark plans
as a map-side top-k (TakeOrderedAndProject).
"""

from __future__ import annotations

from unicodedata import normalize

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from fleetlake import config
from fleetlake.functions.columns import (
    bias_corrected_skew,
    day_part,
    day_part_order,
    safe_ratio,
    upper_trim,
    weekday0,
)
from fleetlake.operators.features import days_out_of_service, route_totals


def late(col="retraso_min") -> Column:
    return F.col(col) > config.LATE_THRESHOLD_MIN


def delivery_profile(ok: DataFrame, *keys) -> DataFrame:
    """Per key: entregas, viajes, retraso_medio, retrasadas, pct_retrasadas."""
    return ok.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("entregas"),
        F.countDistinct("viaje_id").alias("viajes"),
        F.avg("retraso_min").alias("retraso_medio"),
        F.count_if(late()).alias("retrasadas"),
    ).withColumn("pct_retrasadas", 100.0 * F.col("retrasadas") / F.col("entregas"))


def top_n(df: DataFrame, order: list[Column], n: int, rank_col: str = "rango") -> DataFrame:
    """First ``n`` rows in ``order`` with a 1-based rank (map-side top-k, then a window over n rows)."""
    if int(n) < 1:
        raise ValueError("the number of rows must be at least 1")
    limited = df.orderBy(*order).limit(int(n))
    return limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


ROUTE_ORDERS = ("VOLUMEN", "RETRASO", "INCIDENCIA")


def route_ranking(ok: DataFrame, routes: DataFrame, orden: str = "VOLUMEN", top: int = 10) -> DataFrame:
    orden = str(orden).upper()
    if orden not in ROUTE_ORDERS:
        raise ValueError(f"orden must be one of {ROUTE_ORDERS}, got {orden!r}")
    prof = delivery_profile(ok.where(F.col("ruta_id").isNotNull()), "ruta_id")
    known = route_totals(routes).select(F.col("_id").alias("ruta_id"), "codigo_ruta",
                                        F.col("distancia_total_km").alias("distancia_media"))
    df = prof.join(known, "ruta_id", "left")
    tie = [F.col("codigo_ruta").asc_nulls_last(), F.col("ruta_id").asc()]
    if orden == "VOLUMEN":
        order = [F.col("entregas").desc()] + tie
    else:
        df = df.where(F.col("entregas") >= config.MIN_DELIVERIES_FOR_RATES)
        metric = "retraso_medio" if orden == "RETRASO" else "pct_retrasadas"
        order = [F.col(metric).desc_nulls_last()] + tie
    return top_n(df, order, top).select("rango", "ruta_id", "codigo_ruta", "entregas", "viajes", "retraso_medio",
                                        "retrasadas", "pct_retrasadas", "distancia_media")


def cause_pareto(ok: DataFrame) -> DataFrame:
    """Pareto of causes over late OK deliveries with the vital few (up to and incl. the one crossing 80 %)."""
    lateones = ok.where(late()).withColumn(
        "causa", F.coalesce(upper_trim("causa_retraso"), F.lit(config.UNRECORDED_CAUSE)))
    agg = lateones.groupBy("causa").agg(F.count(F.lit(1)).alias("n"), F.avg("retraso_min").alias("retraso_medio"))
    order = [F.col("n").desc(), F.col("causa").asc()]
    w_all = Window.partitionBy()
    w_run = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (agg.withColumn("pct", 100.0 * F.col("n") / F.sum("n").over(w_all))
               .withColumn("orden", F.row_number().over(Window.orderBy(*order)).cast("int"))
               .withColumn("pct_acumulado", F.sum("pct").over(w_run))
               .withColumn("vital", (F.col("pct_acumulado") - F.col("pct")) < 80)
               .select("orden", "causa", "n", "retraso_medio", "pct", "pct_acumulado", "vital"))


def with_cells(ok: DataFrame) -> DataFrame:
    if "franja_horaria" not in ok.columns:
        ok = ok.withColumn("franja_horaria", day_part(F.hour("hora_estimada_llegada")))
    return ok.withColumn("dia_semana", weekday0("fecha"))


def saturation_cells(ok: DataFrame) -> DataFrame:
    cells = with_cells(ok).groupBy("franja_horaria", "dia_semana").agg(
        F.count(F.lit(1)).alias("entregas"), F.avg("retraso_min").alias("retraso_medio"))
    peak = Window.orderBy(F.col("entregas").desc(), day_part_order("franja_horaria"), F.col("dia_semana"))
    return (cells.withColumn("pct_entregas", 100.0 * F.col("entregas") / F.sum("entregas").over(Window.partitionBy()))
                 .withColumn("pico", F.row_number().over(peak) == 1))


def saturation_pivot(ok: DataFrame) -> DataFrame:
    """Five fixed day-part rows by seven weekday columns of delivery counts (0 when empty)."""
    spark = ok.sparkSession
    parts = spark.createDataFrame([(i, name) for i, name in enumerate(config.DAY_PART_NAMES, start=1)],
                                  "orden int, franja_horaria string")
    piv = with_cells(ok).groupBy("franja_horaria").pivot("dia_semana", list(range(7))).count()
    df = parts.join(piv, "franja_horaria", "left")
    cols = [F.coalesce(F.col(str(d)), F.lit(0)).cast("long").alias(f"d{d}") for d in range(7)]
    df = df.select("orden", "franja_horaria", *cols)
    return df.withColumn("total", sum((F.col(f"d{d}") for d in range(7)), F.lit(0).cast("long")))


VEHICLE_CRITERIA = {
    "ENTREGAS": ("entregas", False),
    "PCT_RETRASADAS": ("pct_retrasadas", False),
    "RETRASO_MEDIO": ("retraso_medio", False),
    "COSTO_POR_ENTREGA": ("costo_por_entrega", False),
    "RENDIMIENTO": ("rendimiento_real_km_l", True),
    "COSTO_TOTAL": ("costo_total_operacion", False),
    "COMBUSTIBLE": ("litros", False),
    "USO": ("km_recorridos", False),
}


def vehicle_table(vehicle_metrics: DataFrame, ok: DataFrame) -> DataFrame:
    """Per vehicles row: OK deliveries (0 if none), delay profile, cost and efficiency."""
    prof = ok.where(F.col("vehiculo_id").isNotNull()).groupBy("vehiculo_id").agg(
        F.count(F.lit(1)).alias("entregas"), F.avg("retraso_min").alias("retraso_medio"),
        (100.0 * F.avg(late().cast("double"))).alias("pct_retrasadas"))
    df = vehicle_metrics.join(prof, vehicle_metrics["_id"] == prof["vehiculo_id"], "left").drop("vehiculo_id")
    df = df.withColumn("entregas", F.coalesce(F.col("entregas"), F.lit(0)).cast("long"))
    return df.withColumn("costo_por_entrega", safe_ratio("costo_total_operacion", "entregas"))


def vehicle_ranking(table: DataFrame, criterio: str = "COSTO_TOTAL", top: int = 20) -> DataFrame:
    criterio = str(criterio).upper()
    if criterio not in VEHICLE_CRITERIA:
        raise ValueError(f"criterio must be one of {tuple(VEHICLE_CRITERIA)}")
    metric, ascending = VEHICLE_CRITERIA[criterio]
    first = F.col(metric).asc_nulls_last() if ascending else F.col(metric).desc_nulls_last()
    order = [first, F.col("codigo_vehiculo").asc_nulls_last(), F.col("_id").asc()]
    return top_n(table, order, top).select(
        "rango", "_id", "codigo_vehiculo", "entregas", "retraso_medio", "pct_retrasadas",
        "costo_total_operacion", "costo_por_entrega", "rendimiento_real_km_l", "litros", "km_recorridos")


def z(c: str) -> Column:
    """Null as 0.0."""
    return F.coalesce(F.col(c), F.lit(0.0))


def fleet_totals(vehicle_metrics: DataFrame, ok: DataFrame) -> DataFrame:
    known = ok.join(vehicle_metrics.select(F.col("_id").alias("vehiculo_id")), "vehiculo_id", "left_semi")
    e = known.agg(F.count(F.lit(1)).alias("entregas"))
    v = vehicle_metrics.agg(
        F.count(F.lit(1)).alias("vehiculos"),
        F.sum(z("km_recorridos")).alias("km_recorridos"),
        F.sum(z("costo_combustible")).alias("costo_combustible"),
        F.sum(z("costo_mantenimiento")).alias("costo_mantenimiento"),
        F.sum(z("costo_total_operacion")).alias("costo_total_operacion"),
        F.avg(F.when(F.col("rendimiento_real_km_l") != 0, F.col("rendimiento_real_km_l"))).alias("rendimiento_medio"),
        F.count_if(F.col("estado_operativo") == "EN_MANTENIMIENTO").alias("en_mantenimiento"))
    return v.crossJoin(e).select(
        "vehiculos", "entregas", "km_recorridos", "costo_combustible", "costo_mantenimiento",
        "costo_total_operacion",
        safe_ratio("costo_total_operacion", "vehiculos").alias("costo_medio_por_vehiculo"),
        "rendimiento_medio", "en_mantenimiento")


DRIVER_CRITERIA = {
    "PUNTUALIDAD": ("porcentaje_entregas_a_tiempo", True),
    "RETRASO": ("retraso_medio_min", False),
    "ENTREGAS": ("entregas_medibles", False),
}


def operator_ranking(dim_driver: DataFrame, criterio: str = "ENTREGAS", top: int = 30) -> DataFrame:
    """All drivers in order, next to the mean punctuality of those with enough deliveries for a rate."""
    criterio = str(criterio).upper()
    if criterio not in DRIVER_CRITERIA:
        raise ValueError(f"criterio must be one of {tuple(DRIVER_CRITERIA)}")
    metric, ascending = DRIVER_CRITERIA[criterio]
    cand = dim_driver.na.fill(0, ["entregas_medibles"])
    rated = F.when(F.col("entregas_medibles") >= config.MIN_DELIVERIES_FOR_RATES, F.col("porcentaje_entregas_a_tiempo"))
    mean = cand.agg(F.avg(rated).alias("media_plantilla"))
    cand = cand.crossJoin(F.broadcast(mean)).withColumn(
        "diferencia", F.col("porcentaje_entregas_a_tiempo") - F.col("media_plantilla"))
    first = F.col(metric).asc_nulls_last() if ascending else F.col(metric).desc_nulls_last()
    order = [first, F.col("codigo_operador").asc_nulls_last(), F.col("_id").asc()]
    return top_n(cand, order, top).select(
        "rango", "_id", "codigo_operador", "entregas_medibles", "porcentaje_entregas_a_tiempo",
        "retraso_medio_min", "media_plantilla", "diferencia")


PERIODS = {"SEMANA": "week", "MES": "month"}


def trend(ok: DataFrame, agrupacion: str = "SEMANA") -> DataFrame:
    agrupacion = str(agrupacion).upper()
    if agrupacion not in PERIODS:
        raise ValueError(f"agrupacion must be one of {tuple(PERIODS)}")
    period = F.to_date(F.date_trunc(PERIODS[agrupacion], F.col("fecha")))
    return ok.groupBy(period.alias("periodo")).agg(
        F.count(F.lit(1)).alias("entregas"), F.count_if(late()).alias("retrasadas"),
        F.avg("retraso_min").alias("retraso_medio"),
    ).withColumn("pct_retrasadas", 100.0 * F.col("retrasadas") / F.col("entregas"))


def trend_verdict(periods: DataFrame) -> DataFrame:
    """First third against last third of the periods, in time order."""
    w = Window.orderBy("periodo")
    df = (periods.withColumn("_i", F.row_number().over(w))
                 .withColumn("_m", F.count(F.lit(1)).over(Window.partitionBy())))
    df = df.withColumn("_t", F.greatest(F.floor(F.col("_m") / 3), F.lit(1)))
    first = F.col("_i") <= F.col("_t")
    last = F.col("_i") > F.col("_m") - F.col("_t")
    agg = df.agg(
        F.max("_m").cast("int").alias("periodos"),
        F.avg(F.when(first, F.col("retraso_medio"))).alias("retraso_inicio"),
        F.avg(F.when(last, F.col("retraso_medio"))).alias("retraso_fin"),
        F.avg(F.when(first, F.col("entregas"))).alias("_e0"),
        F.avg(F.when(last, F.col("entregas"))).alias("_e1"),
        F.min_by("periodo", F.struct(-F.col("retraso_medio"), F.col("periodo"))).alias("peor_periodo"))
    cambio = F.col("retraso_fin") - F.col("retraso_inicio")
    verdict = (F.when(F.col("periodos") < 3, "INSUFICIENTE").when(F.abs(cambio) <= 0.5, "ESTABLE")
                .when(cambio < -0.5, "MEJORA").otherwise("EMPEORA"))
    return agg.select("periodos", "retraso_inicio", "retraso_fin", cambio.alias("cambio"),
                      verdict.alias("veredicto"),
                      (100.0 * (F.col("_e1") / F.col("_e0") - 1)).alias("volumen_cambio_pct"), "peor_periodo")


def daily_demand(ok: DataFrame) -> DataFrame:
    daily = ok.groupBy(F.to_date("fecha").alias("dia")).agg(
        F.count(F.lit(1)).alias("entregas"), F.avg("retraso_min").alias("retraso_medio"))
    w7 = Window.orderBy("dia").rowsBetween(-6, Window.currentRow)
    peak = Window.orderBy(F.col("entregas").desc(), F.col("dia"))
    return (daily.withColumn("entregas_mm7", F.avg("entregas").over(w7))
                 .withColumn("retraso_mm7", F.avg("retraso_medio").over(w7))
                 .withColumn("pico", F.row_number().over(peak) == 1)
                 .withColumn("correlacion", F.corr("entregas", "retraso_medio").over(Window.partitionBy())))


def delay_histogram(ok: DataFrame, bins: int = 60) -> DataFrame:
    stats = ok.agg(F.min("retraso_min").alias("_min"), F.max("retraso_min").alias("_max"),
                   F.avg("retraso_min").alias("media"), F.median("retraso_min").alias("mediana"),
                   F.count("retraso_min").alias("_n"), F.skewness("retraso_min").alias("_g1"),
                   (100.0 * F.avg(late().cast("double"))).alias("pct_sobre_umbral"))
    stats = stats.withColumn("_w", (F.col("_max") - F.col("_min")) / bins).withColumn(
        "asimetria", bias_corrected_skew("_n", "_g1"))
    b = F.when(F.col("_w") == 0, F.lit(0)).otherwise(
        F.least(F.floor((F.col("retraso_min") - F.col("_min")) / F.col("_w")), F.lit(bins - 1))).cast("int")
    counts = (ok.select("retraso_min").where(F.col("retraso_min").isNotNull())
                .crossJoin(F.broadcast(stats.select("_min", "_w")))
                .groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("n")))
    spark = ok.sparkSession
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin")).crossJoin(F.broadcast(stats))
    df = grid.join(counts, "bin", "left")
    return df.select("bin", (F.col("_min") + F.col("bin") * F.col("_w")).alias("desde"),
                     (F.col("_min") + F.col("bin") * F.col("_w") + F.col("_w")).alias("hasta"),
                     F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
                     "media", "mediana", "asimetria", "pct_sobre_umbral")


def route_box_stats(ok: DataFrame, routes: DataFrame, top: int = 10) -> DataFrame:
    """Box statistics per route for the ``top`` routes with the highest median delay.

    Quartiles for every route in one grouped ``percentile``; whiskers and
    outliers need a second pass, done only for the selected routes (a
    broadcast of at most ``top`` rows).
    """
    q = ok.where(F.col("ruta_id").isNotNull()).groupBy("ruta_id").agg(
        F.count("retraso_min").alias("n"),
        F.percentile("retraso_min", [0.25, 0.5, 0.75]).alias("_q"))
    q = q.select("ruta_id", "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("mediana"),
                 F.col("_q")[2].alias("q3"))
    q = q.join(routes.select(F.col("_id").alias("ruta_id"), "codigo_ruta"), "ruta_id", "left")
    chosen = top_n(q, [F.col("mediana").desc_nulls_last(), F.col("codigo_ruta").asc_nulls_last(),
                       F.col("ruta_id").asc()], top)
    chosen = chosen.withColumn("_lo", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))) \
                   .withColumn("_hi", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1")))
    x = F.col("retraso_min")
    inside = (x >= F.col("_lo")) & (x <= F.col("_hi"))
    whiskers = (ok.select("ruta_id", "retraso_min").join(F.broadcast(chosen.select("ruta_id", "_lo", "_hi")), "ruta_id")
                  .groupBy("ruta_id").agg(F.min(F.when(inside, x)).alias("bigote_inferior"),
                                          F.max(F.when(inside, x)).alias("bigote_superior"),
                                          F.count_if(~inside).alias("atipicos")))
    glob = ok.agg(F.median("retraso_min").alias("mediana_global"))
    df = chosen.join(whiskers, "ruta_id", "left").crossJoin(F.broadcast(glob))
    return df.select("rango", "ruta_id", "codigo_ruta", "n", "q1", "mediana", "q3", "bigote_inferior",
                     "bigote_superior", F.coalesce(F.col("atipicos"), F.lit(0)).cast("long").alias("atipicos"),
                     "mediana_global", (F.col("mediana") - F.col("mediana_global")).alias("diferencia"))


def daypart_distribution(ok: DataFrame) -> DataFrame:
    cells = with_cells(ok)
    parts = []
    for dim, col in (("FRANJA", F.col("franja_horaria")), ("DIA", F.col("dia_semana").cast("string"))):
        g = cells.groupBy(col.alias("valor")).agg(
            F.count(F.lit(1)).alias("n"), F.avg("retraso_min").alias("media"),
            F.median("retraso_min").alias("mediana"))
        parts.append(g.withColumn("dimension", F.lit(dim)))
    df = parts[0].unionByName(parts[1])
    worst = Window.partitionBy("dimension").orderBy(F.col("media").desc(), F.col("valor"))
    best = Window.partitionBy("dimension").orderBy(F.col("media").asc(), F.col("valor"))
    return (df.withColumn("peor", F.row_number().over(worst) == 1)
              .withColumn("mejor", F.row_number().over(best) == 1)
              .select("dimension", "valor", "n", "media", "mediana", "peor", "mejor"))


def vehicle_cost_top(vehicle_metrics: DataFrame, top: int = 10) -> DataFrame:
    df = vehicle_metrics.withColumn(
        "desviacion_pct",
        safe_ratio(100.0 * (F.col("rendimiento_real_km_l") - F.col("rendimiento_nominal_km_l")),
                   "rendimiento_nominal_km_l"))
    worst = (df.where(F.col("desviacion_pct").isNotNull())
               .agg(F.min_by("_id", F.struct("desviacion_pct", "codigo_vehiculo", "_id")).alias("_worst")))
    ranked = top_n(df, [F.col("costo_total_operacion").desc_nulls_last(),
                        F.col("codigo_vehiculo").asc_nulls_last(), F.col("_id").asc()], top)
    ranked = ranked.crossJoin(F.broadcast(worst))
    return ranked.select(
        "rango", "_id", "codigo_vehiculo",
        F.coalesce(F.col("costo_combustible"), F.lit(0.0)).alias("costo_combustible"),
        F.coalesce(F.col("costo_mantenimiento"), F.lit(0.0)).alias("costo_mantenimiento"),
        "costo_total_operacion", "desviacion_pct",
        F.coalesce(F.col("_id") == F.col("_worst"), F.lit(False)).alias("peor_rendimiento"))


def days_since_service_at_close(per_delivery: DataFrame, vehicles: DataFrame, top: int = 12) -> DataFrame:
    """Per vehicle the days-since-maintenance of its latest delivery (fecha, folio) with a value."""
    last = (per_delivery.where(F.col("dias_desde_mantenimiento").isNotNull())
            .groupBy("vehiculo_id")
            .agg(F.max_by("dias_desde_mantenimiento", F.struct("fecha", "folio_entrega")).alias("dias")))
    df = last.join(vehicles.select(F.col("_id").alias("vehiculo_id"), "codigo_vehiculo"), "vehiculo_id", "inner")
    ranked = top_n(df, [F.col("dias").desc(), F.col("codigo_vehiculo").asc_nulls_last(),
                        F.col("vehiculo_id").asc()], top)
    return ranked.select("rango", "vehiculo_id", "codigo_vehiculo", F.col("dias").cast("int").alias("dias"),
                         (F.col("dias") >= config.MAINTENANCE_PERIOD_DAYS).alias("vencido"))


def station_name(c="estacion") -> Column:
    v = F.regexp_replace(F.trim(F.col(c)), " +", " ")
    return F.when(v == "", F.lit(None).cast("string")).otherwise(v)


def fuel_summary(fuel: DataFrame) -> DataFrame:
    """Totals per station; names trimmed, blanks collapsed, case-insensitive, shown in the commonest casing."""
    named = fuel.withColumn("_name", station_name()).withColumn(
        "_key", F.coalesce(F.lower(F.col("_name")), F.lit("\u0000")))
    spelling = (named.groupBy("_key", "_name").agg(F.count(F.lit(1)).alias("_n"))
                     .groupBy("_key").agg(F.min_by("_name", F.struct(-F.col("_n"), F.col("_name"))).alias("_shown")))
    totals = named.groupBy("_key").agg(
        F.count(F.lit(1)).alias("cargas"), F.sum("litros").alias("litros"),
        F.sum(F.col("litros") * F.col("precio_por_litro")).alias("costo"),
        F.countDistinct("vehiculo_id").alias("vehiculos"))
    df = totals.join(spelling, "_key", "left")
    return df.select(F.coalesce(F.col("_shown"), F.lit("SIN ESTACION")).alias("estacion"), "cargas", "litros",
                     "costo", safe_ratio("costo", "litros").alias("precio_medio"), "vehiculos")


def maintenance_cost_top(orders: DataFrame, vehicles: DataFrame, k: int = 10) -> DataFrame:
    days = F.when(F.col("fecha_realizada").isNotNull(), days_out_of_service())
    agg = orders.where(F.col("estatus") == "REALIZADO").groupBy("vehiculo_id").agg(
        F.count(F.lit(1)).alias("servicios"), F.sum("costo").alias("costo"), F.sum(days).cast("long").alias("dias_fuera"))
    ranked = top_n(agg, [F.col("costo").desc_nulls_last(), F.col("vehiculo_id").asc_nulls_last()], k)
    v = vehicles.select(F.col("_id").alias("vehiculo_id"), "codigo_vehiculo", "placa")
    return ranked.join(v, "vehiculo_id", "inner").select(
        "rango", "vehiculo_id", "codigo_vehiculo", "placa", "servicios", "costo", "dias_fuera")


def zero_filled_counts(df: DataFrame, column: str, catalogue: tuple[str, ...], label: str,
                       open_col: str | None = None) -> DataFrame:
    """Counts per catalogue value (0 when absent), the dominant value, and optional open counts."""
    spark = df.sparkSession
    cat = spark.createDataFrame([(v,) for v in catalogue], "valor string")
    aggs = [F.count(F.lit(1)).alias("n")]
    if open_col:
        aggs.append(F.count_if(F.col(open_col).isNull()).alias("abiertos"))
    counts = df.select(upper_trim(column).alias("valor"), *([F.col(open_col)] if open_col else [])).groupBy(
        "valor").agg(*aggs)
    out = cat.join(counts, "valor", "left").withColumn("n", F.coalesce(F.col("n"), F.lit(0)).cast("long"))
    if open_col:
        out = out.withColumn("abiertos", F.coalesce(F.col("abiertos"), F.lit(0)).cast("long"))
    else:
        out = out.withColumn("abiertos", F.lit(None).cast("long"))
    dom = Window.orderBy(F.col("n").desc(), F.col("valor"))
    return out.select(F.lit(label).alias("campo"), "valor", "n", (F.row_number().over(dom) == 1).alias("dominante"),
                      "abiertos")


def inefficient_units(table: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Vehicles above the fleet mean cost and below the fleet mean deliveries, with problem flags."""
    df = table.withColumn("costo_total_operacion", F.coalesce(F.col("costo_total_operacion"), F.lit(0.0)))
    means = df.agg(F.avg("costo_total_operacion").alias("_cm"), F.avg("entregas").alias("_em"))
    df = df.crossJoin(F.broadcast(means)).where(
        (F.col("costo_total_operacion") > F.col("_cm")) & (F.col("entregas") < F.col("_em")))
    df = (df.withColumn("costo_por_entrega", safe_ratio("costo_total_operacion", "entregas"))
            .withColumn("problema_retraso", F.coalesce(F.col("retraso_medio") > config.LATE_THRESHOLD_MIN, F.lit(False)))
            .withColumn("problema_rendimiento",
                        F.coalesce(F.col("rendimiento_real_km_l") < F.col("rendimiento_nominal_km_l"), F.lit(False))))
    # The dearest unit per delivery; ties go to the first code, then to the first id.
    worst = df.where(F.col("costo_por_entrega").isNotNull()).agg(F.min_by("_id", F.struct(
        -F.col("costo_por_entrega"), F.col("codigo_vehiculo").isNull(), F.col("codigo_vehiculo"), F.col("_id"))).alias("_peor"))
    df = df.crossJoin(F.broadcast(worst)).withColumn("peor", F.coalesce(F.col("_id") == F.col("_peor"), F.lit(False)))
    return df.select("_id", "codigo_vehiculo", "costo_total_operacion", "entregas", "costo_por_entrega",
                     "problema_retraso", "problema_rendimiento", "peor")


def latest_per_key(df: DataFrame, key: str, order: list[Column], n: int, pos: str = "posicion") -> DataFrame:
    """First ``n`` rows per key in ``order``; Spark pushes the rank limit below the shuffle."""
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn(pos, F.row_number().over(w).cast("int")).where(F.col(pos) <= int(n))


def distinct_places(fuel: DataFrame, consignees: DataFrame) -> DataFrame:
    st = fuel.select(F.trim("estacion").alias("valor")).withColumn("lista", F.lit("ESTACION"))
    mu = (consignees.select(F.explode("direcciones").alias("d"))
                    .select(F.trim(F.col("d.municipio")).alias("valor")).withColumn("lista", F.lit("MUNICIPIO")))
    vals = st.unionByName(mu).where(F.col("valor").isNotNull() & (F.col("valor") != "")).distinct()
    w = Window.partitionBy("lista").orderBy("valor")
    return vals.withColumn("orden", F.row_number().over(w).cast("int")).select("lista", "valor", "orden")


def routes_serving_consignee(routes: DataFrame, consignees: DataFrame) -> DataFrame:
    stops = routes.select(F.col("_id").alias("ruta_id"), "codigo_ruta", F.explode("paradas").alias("p"))
    stops = stops.select("ruta_id", "codigo_ruta", F.col("p.cliente_id").alias("cliente_id"),
                         F.col("p.orden").alias("orden"))
    known = stops.join(consignees.select(F.col("_id").alias("cliente_id")), "cliente_id", "left_semi")
    return known.groupBy("cliente_id", "ruta_id", "codigo_ruta").agg(
        F.count(F.lit(1)).cast("int").alias("paradas"), F.min("orden").cast("int").alias("primera_orden"))


def zone_summary(dim_route: DataFrame) -> DataFrame:
    return dim_route.groupBy("zona").agg(
        F.count(F.lit(1)).alias("rutas"), F.avg("retraso_medio_min").alias("retraso_medio"),
        F.avg("incidentes_por_viaje").alias("incidentes_por_viaje"),
        F.sum(F.coalesce(F.col("entregas"), F.lit(0))).cast("long").alias("entregas"))


# A word starts with a letter; combining marks belong to it.
LETTERS = r"\p{L}[\p{L}\p{M}]*"


@F.arrow_udf(StringType())
def composed(texts: pa.Array) -> pa.Array:
    """Unicode composed form, so that an accented letter equals the letter with a combining accent."""
    return pa.array([text and normalize("NFC", text) for text in texts.to_pylist()], pa.string())


def keyword_counts(deliveries: DataFrame, incidents: DataFrame) -> DataFrame:
    """Words of delivery notes and incident descriptions with the late share or commonest incident type beside them.

    ``deliveries`` are cleaned. Every text gives each of its words once for the
    texts and once per occurrence, so that nothing is gathered by text and a
    word in every text is added up before the shuffle.
    """
    measured = F.col("calidad_dato") == "OK"
    texts = deliveries.select(F.lit("ENTREGA").alias("fuente"), F.col("observaciones").alias("texto"),
                              F.when(measured, late().cast("int")).alias("tarde"), F.lit(None).cast("string").alias("tipo"))
    texts = texts.unionByName(incidents.select(
        F.lit("INCIDENTE").alias("fuente"), F.col("descripcion").alias("texto"), F.lit(None).cast("int").alias("tarde"),
        upper_trim("tipo").alias("tipo"))).where(F.col("texto").isNotNull())
    words = F.regexp_extract_all(composed(F.lower("texto")), F.lit(LETTERS), F.lit(0))
    listed = texts.withColumn("palabras", words)
    found = listed.select("fuente", "tipo", "tarde", F.lit(1).alias("texto"), F.explode(F.array_distinct("palabras")).alias("palabra"))
    found = found.unionByName(listed.select("fuente", "tipo", F.lit(None).cast("int").alias("tarde"), F.lit(0).alias("texto"),
                                            F.explode("palabras").alias("palabra")))
    by_type = found.groupBy("fuente", "palabra", "tipo").agg(
        F.sum("texto").alias("textos"), F.count_if(F.col("texto") == 0).alias("apariciones"),
        F.sum("tarde").alias("tarde"), F.count("tarde").alias("medidas"))
    commonest = F.min(F.when(F.col("tipo").isNotNull(), F.struct(-F.col("textos"), "tipo")))["tipo"]
    by_word = by_type.groupBy("fuente", "palabra").agg(
        F.sum("textos").alias("textos"), F.sum("apariciones").alias("apariciones"),
        F.try_divide(100.0 * F.sum("tarde"), F.sum("medidas")).alias("pct_retrasadas"), commonest.alias("tipo_principal"))
    # Two rows, one for each source.
    totals = texts.groupBy("fuente").agg(F.count(F.lit(1)).alias("_texts"))
    return by_word.join(F.broadcast(totals), "fuente").select(
        "fuente", "palabra", "textos", "apariciones", (100.0 * F.col("textos") / F.col("_texts")).alias("pct_textos"),
        "pct_retrasadas", "tipo_principal")
