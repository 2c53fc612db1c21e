"""Profiling jobs over the delivery table and the delay target."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.operators import cleaning, features, marts, profiling, quality
from fleetlake.plans.common import CLEAN_CTE, DELAY_SQL, open_tables, utc_date_sql, utc_hour_sql


def _ok(t):
    return cleaning.ok_deliveries(t.deliveries)


def column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type class, nulls, exact distinct values, cardinality and finding per delivery column."""
    return profiling.column_profile(open_tables(spark, base_dir).deliveries)


def column_profile_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """The column profile with HyperLogLog distinct counts."""
    return profiling.column_profile(open_tables(spark, base_dir).deliveries, approximate=True).drop("clase")


def numeric_describe(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact describe of stop order, planned minutes, distance and delay over kept deliveries."""
    t = open_tables(spark, base_dir)
    df = cleaning.with_delay(cleaning.dedupe_deliveries(t.deliveries))
    return profiling.numeric_describe(df, ["orden_parada", "tiempo_estimado_min", "distancia_km", "retraso_min"])


def category_frequencies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frequencies of the low-cardinality text columns of deliveries."""
    return profiling.category_frequencies(open_tables(spark, base_dir).deliveries)


def nulls_by_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing arrival, cause, history and incident list per delivery status."""
    return profiling.nulls_by_status(open_tables(spark, base_dir).deliveries,
                                     ("hora_real_llegada", "causa_retraso", "historial_estatus", "incidentes_ids"))


def _raw_delays(spark, base_dir):
    return quality.raw_delays(open_tables(spark, base_dir).deliveries)


def delay_distribution_moments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shape of the delay: moments, bias-corrected skewness and kurtosis, quartiles and outliers."""
    return profiling.distribution_moments(_raw_delays(spark, base_dir))


def delay_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delay counts in six right-closed bands."""
    return profiling.delay_bands(_raw_delays(spark, base_dir))


def class_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Balance of the late label with the imbalance ratio."""
    return profiling.class_balance(_raw_delays(spark, base_dir))


def delay_by_hour_weekday_stop(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean delay and late share by arrival hour, weekday and stop order."""
    return profiling.delay_by_dimension(_ok(open_tables(spark, base_dir)))


def stratified_delay_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean delay by route length and stop order for route lengths with 200+ deliveries."""
    t = open_tables(spark, base_dir)
    return profiling.stratified_means(_ok(t), t.routes)


NUMERIC_FEATURES = ["orden_parada", "tiempo_estimado_min", "distancia_km", "dia_semana", "es_fin_semana", "mes",
                    "numero_paradas_ruta", "distancia_total_ruta_km", "velocidad_efectiva_kmh",
                    "antiguedad_vehiculo_anios", "rendimiento_nominal_km_l", "experiencia_operador_meses",
                    "retraso_salida_min", "n_incidentes_acumulados", "incidentes_viaje"]


def target_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlation of each numeric model feature with the delay."""
    t = open_tables(spark, base_dir)
    df = features.time_features(_ok(t))
    df = features.context_features(df, t.routes, t.vehicles, t.drivers, t.consignees, t.trips, t.incidents)
    return profiling.correlations_with(df, "retraso_min", NUMERIC_FEATURES)


ROUTE_VARIABLES = ["numero_paradas", "distancia_total_km", "tiempo_estimado_total_min", "velocidad_efectiva_kmh",
                   "entregas", "retraso_medio_min", "pct_entregas_retrasadas", "incidentes_por_viaje",
                   "retraso_salida_medio_min"]


def route_profiles(t) -> DataFrame:
    """Route dimension with the effective speed of the stop list."""
    dim = marts.dim_route(t.routes, _ok(t), t.trips, t.incidents)
    return dim.withColumn("velocidad_efectiva_kmh",
                          F.when(F.col("tiempo_estimado_total_min") != 0,
                                 F.col("distancia_total_km") / (F.col("tiempo_estimado_total_min") / 60.0)))


def redundant_feature_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Route profile variable pairs with |r| >= 0.80."""
    return profiling.redundant_pairs(route_profiles(open_tables(spark, base_dir)), ROUTE_VARIABLES)


def approx_delay_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate delay percentiles at cluster scale with the exact count."""
    return profiling.approx_quantiles(_ok(open_tables(spark, base_dir)))


_RAW = f"""d AS (SELECT {DELAY_SQL} AS r FROM deliveries
                 WHERE hora_real_llegada IS NOT NULL AND hora_estimada_llegada IS NOT NULL)"""

DELAY_DISTRIBUTION_MOMENTS_SQL = f"""
WITH {_RAW},
s AS (SELECT count(r) AS n, avg(r) AS media, quantile_cont(r, 0.5) AS mediana, stddev_samp(r) AS desviacion,
             min(r) AS minimo, max(r) AS maximo, skewness(r) AS asimetria, kurtosis(r) AS curtosis,
             quantile_cont(r, 0.25) AS q1, quantile_cont(r, 0.75) AS q3 FROM d)
SELECT n, media, mediana, desviacion, minimo, maximo, asimetria, curtosis, q1, q3,
       q1 - 1.5 * (q3 - q1) AS limite_inferior, q3 + 1.5 * (q3 - q1) AS limite_superior,
       100.0 * (SELECT count(*) FROM d WHERE r < q1 - 1.5 * (q3 - q1) OR r > q3 + 1.5 * (q3 - q1)) / n AS pct_atipicos
FROM s
"""

DELAY_BANDS_SQL = f"""
WITH {_RAW},
b AS (SELECT * FROM (VALUES ('(-inf,0]', 1), ('(0,5]', 2), ('(5,15]', 3), ('(15,30]', 4), ('(30,60]', 5),
                            ('(60,inf)', 6)) v(banda, orden)),
x AS (SELECT CASE WHEN r <= 0 THEN 1 WHEN r <= 5 THEN 2 WHEN r <= 15 THEN 3 WHEN r <= 30 THEN 4
                  WHEN r <= 60 THEN 5 ELSE 6 END AS orden FROM d)
SELECT banda, orden, (SELECT count(*) FROM x WHERE x.orden = b.orden) AS n,
       100.0 * (SELECT count(*) FROM x WHERE x.orden = b.orden) / (SELECT count(*) FROM d) AS pct
FROM b
"""

CLASS_BALANCE_SQL = f"""
WITH {_RAW},
c AS (SELECT count(*) FILTER (WHERE r <= 15) AS n0, count(*) FILTER (WHERE r > 15) AS n1 FROM d)
SELECT 0 AS es_retraso, n0 AS n, 100.0 * n0 / (n0 + n1) AS pct,
       greatest(n0, n1) / greatest(least(n0, n1), 1) AS razon_desbalance FROM c
UNION ALL
SELECT 1, n1, 100.0 * n1 / (n0 + n1), greatest(n0, n1) / greatest(least(n0, n1), 1) FROM c
"""

NULLS_BY_STATUS_SQL = """
WITH g AS (SELECT NULLIF(upper(trim(estatus)), '') AS estatus, count(*) AS filas,
                  count(*) FILTER (WHERE hora_real_llegada IS NULL) AS a, count(*) FILTER (WHERE causa_retraso IS NULL) AS b,
                  count(*) FILTER (WHERE historial_estatus IS NULL) AS c, count(*) FILTER (WHERE incidentes_ids IS NULL) AS e
           FROM deliveries GROUP BY 1)
SELECT estatus, 'hora_real_llegada' AS campo, a AS nulos, filas, 100.0 * a / filas AS pct FROM g
UNION ALL SELECT estatus, 'causa_retraso', b, filas, 100.0 * b / filas FROM g
UNION ALL SELECT estatus, 'historial_estatus', c, filas, 100.0 * c / filas FROM g
UNION ALL SELECT estatus, 'incidentes_ids', e, filas, 100.0 * e / filas FROM g
"""

DELAY_BY_HOUR_WEEKDAY_STOP_SQL = f"""
WITH {CLEAN_CTE}
SELECT 'HORA' AS dimension, CAST({utc_hour_sql('hora_estimada_llegada')} AS INTEGER) AS valor, count(*) AS n,
       avg(retraso_min) AS retraso_medio, 100.0 * avg(CASE WHEN retraso_min > 15 THEN 1.0 ELSE 0.0 END) AS pct_retrasadas
FROM ok GROUP BY 2
UNION ALL
SELECT 'DIA', CAST(isodow({utc_date_sql('fecha')}) - 1 AS INTEGER), count(*), avg(retraso_min),
       100.0 * avg(CASE WHEN retraso_min > 15 THEN 1.0 ELSE 0.0 END) FROM ok GROUP BY 2
UNION ALL
SELECT 'PARADA', orden_parada, count(*), avg(retraso_min),
       100.0 * avg(CASE WHEN retraso_min > 15 THEN 1.0 ELSE 0.0 END) FROM ok GROUP BY 2
"""

STRATIFIED_DELAY_MEANS_SQL = f"""
WITH {CLEAN_CTE},
s AS (SELECT CAST(coalesce(len(r.paradas), 0) AS INTEGER) AS numero_paradas, ok.orden_parada, count(*) AS n,
             avg(ok.retraso_min) AS retraso_medio
      FROM ok JOIN routes r ON r._id = ok.ruta_id GROUP BY 1, 2)
SELECT numero_paradas, orden_parada, n, retraso_medio FROM (
  SELECT *, sum(n) OVER (PARTITION BY numero_paradas) AS tot FROM s) WHERE tot >= 200
"""

NUMERIC_DESCRIBE_SQL = f"""
WITH k AS (SELECT *, {DELAY_SQL} AS retraso_min FROM (
             SELECT *, row_number() OVER (PARTITION BY viaje_id, cliente_id, orden_parada
                                          ORDER BY folio_entrega, _id) AS rn FROM deliveries) WHERE rn = 1)
SELECT 'orden_parada' AS variable, count(orden_parada) AS n, avg(orden_parada) AS media,
       stddev_samp(orden_parada) AS desviacion, min(orden_parada)::DOUBLE AS minimo,
       quantile_cont(orden_parada, 0.25) AS p25, quantile_cont(orden_parada, 0.5) AS p50,
       quantile_cont(orden_parada, 0.75) AS p75, max(orden_parada)::DOUBLE AS maximo FROM k
UNION ALL SELECT 'tiempo_estimado_min', count(tiempo_estimado_min), avg(tiempo_estimado_min),
       stddev_samp(tiempo_estimado_min), min(tiempo_estimado_min), quantile_cont(tiempo_estimado_min, 0.25),
       quantile_cont(tiempo_estimado_min, 0.5), quantile_cont(tiempo_estimado_min, 0.75), max(tiempo_estimado_min) FROM k
UNION ALL SELECT 'distancia_km', count(distancia_km), avg(distancia_km), stddev_samp(distancia_km), min(distancia_km),
       quantile_cont(distancia_km, 0.25), quantile_cont(distancia_km, 0.5), quantile_cont(distancia_km, 0.75),
       max(distancia_km) FROM k
UNION ALL SELECT 'retraso_min', count(retraso_min), avg(retraso_min), stddev_samp(retraso_min), min(retraso_min),
       quantile_cont(retraso_min, 0.25), quantile_cont(retraso_min, 0.5), quantile_cont(retraso_min, 0.75),
       max(retraso_min) FROM k
"""


def _profile_sql() -> str:
    from fleetlake.sources.schemas import DELIVERIES
    from pyspark.sql.types import ArrayType, MapType, StructType

    parts = []
    for f in DELIVERIES.fields:
        nested = isinstance(f.dataType, (StructType, ArrayType, MapType))
        clase = "SEMI_ESTRUCTURADA" if nested else ("NO_ESTRUCTURADA" if f.name == "observaciones" else "ESTRUCTURADA")
        parts.append(f"SELECT '{f.name}' AS columna, '{clase}' AS clase, count(\"{f.name}\") AS no_nulos, "
                     f"count(*) - count(\"{f.name}\") AS nulos, "
                     f"100.0 * (count(*) - count(\"{f.name}\")) / count(*) AS pct_nulos, "
                     f"count(DISTINCT \"{f.name}\") AS distintos FROM deliveries")
    inner = " UNION ALL ".join(parts)
    return f"""
WITH p AS ({inner})
SELECT columna, clase, no_nulos, nulos, pct_nulos, distintos,
       CASE WHEN no_nulos > 0 THEN distintos / no_nulos END AS cardinalidad,
       CASE WHEN no_nulos = 0 THEN 'VACIA' WHEN distintos = 1 THEN 'CONSTANTE'
            WHEN distintos / no_nulos > 0.95 THEN 'IDENTIFICADOR' END AS hallazgo
FROM p
"""


COLUMN_PROFILE_SQL = _profile_sql()


def _frequencies_sql() -> str:
    from fleetlake.sources.schemas import DELIVERIES
    from pyspark.sql.types import StringType

    cols = [f.name for f in DELIVERIES.fields if isinstance(f.dataType, StringType)]
    long = " UNION ALL ".join(f"SELECT '{c}' AS columna, \"{c}\" AS valor FROM deliveries WHERE \"{c}\" IS NOT NULL"
                              for c in cols)
    return f"""
WITH l AS ({long}),
g AS (SELECT columna, valor, count(*) AS n FROM l GROUP BY 1, 2),
k AS (SELECT columna FROM g GROUP BY 1 HAVING count(*) BETWEEN 1 AND 12)
SELECT g.columna, g.valor, g.n, 100.0 * g.n / (SELECT count(*) FROM deliveries) AS pct
FROM g JOIN k USING (columna)
"""


CATEGORY_FREQUENCIES_SQL = _frequencies_sql()

_FEATURES_CTE = f"""
{CLEAN_CTE},
r AS (SELECT _id, zona, coalesce(len(paradas), 0) AS n,
             coalesce(list_sum([coalesce(p.distancia_desde_anterior_km, 0) for p in paradas]), 0) AS dist,
             coalesce(list_sum([coalesce(p.tiempo_estimado_min, 0) for p in paradas]), 0) AS mins FROM routes),
ipt AS (SELECT viaje_id, count(*) AS c FROM incidents WHERE viaje_id IS NOT NULL GROUP BY viaje_id),
f AS (SELECT k.retraso_min, k.orden_parada, k.tiempo_estimado_min, k.distancia_km,
             isodow({utc_date_sql('k.fecha')}) - 1 AS dia_semana,
             CASE WHEN isodow({utc_date_sql('k.fecha')}) >= 6 THEN 1 ELSE 0 END AS es_fin_semana,
             month({utc_date_sql('k.fecha')}) AS mes, r.n AS numero_paradas_ruta, r.dist AS distancia_total_ruta_km,
             CASE WHEN r.mins = 0 THEN NULL ELSE r.dist / (r.mins / 60.0) END AS velocidad_efectiva_kmh,
             CASE WHEN v.anio IS NULL THEN NULL ELSE greatest(year({utc_date_sql('k.fecha')}) - v.anio, 0) END
               AS antiguedad_vehiculo_anios,
             v.rendimiento_nominal_km_l,
             CASE WHEN d.fecha_ingreso IS NULL THEN NULL
                  ELSE greatest(floor((epoch_us(k.fecha) - epoch_us(d.fecha_ingreso)) / 86400000000.0), 0) / 30.44 END
               AS experiencia_operador_meses,
             (epoch_us(t.hora_salida_real) - epoch_us(t.hora_salida_programada)) / 60000000.0 AS retraso_salida_min,
             coalesce(len(k.incidentes_ids), 0) AS n_incidentes_acumulados, coalesce(ipt.c, 0) AS incidentes_viaje
      FROM ok k LEFT JOIN r ON r._id = k.ruta_id LEFT JOIN vehicles v ON v._id = k.vehiculo_id
      LEFT JOIN drivers d ON d._id = k.operador_id LEFT JOIN trips t ON t._id = k.viaje_id
      LEFT JOIN ipt ON ipt.viaje_id = k.viaje_id)"""

TARGET_CORRELATIONS_SQL = f"""
WITH {_FEATURES_CTE},
c AS ({" UNION ALL ".join(
    f"SELECT '{v}' AS variable, CASE WHEN isnan(corr(CAST({v} AS DOUBLE), retraso_min)) THEN NULL "
    f"ELSE corr(CAST({v} AS DOUBLE), retraso_min) END AS r, "
    f"count(*) FILTER (WHERE {v} IS NOT NULL AND retraso_min IS NOT NULL) AS n FROM f"
    for v in NUMERIC_FEATURES)})
SELECT variable, r, n, CAST(row_number() OVER (ORDER BY round(abs(r), 12) DESC NULLS LAST, variable) AS INTEGER)
  AS rango FROM c
"""


def _redundant_sql() -> str:
    from fleetlake.plans.marts import DIM_ROUTE_SQL

    names = sorted(ROUTE_VARIABLES)
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i + 1:]]
    corr = " UNION ALL ".join(f"SELECT '{a}' AS variable_a, '{b}' AS variable_b, corr(CAST({a} AS DOUBLE), "
                              f"CAST({b} AS DOUBLE)) AS r FROM c" for a, b in pairs)
    cols = ", ".join(names)
    return f"""
WITH d AS ({DIM_ROUTE_SQL}),
v AS (SELECT *, CASE WHEN tiempo_estimado_total_min <> 0
                     THEN distancia_total_km / (tiempo_estimado_total_min / 60.0) END AS velocidad_efectiva_kmh FROM d),
c AS (SELECT {cols} FROM v WHERE {" AND ".join(f"{n} IS NOT NULL" for n in names)}),
p AS ({corr})
SELECT * FROM p WHERE NOT isnan(r) AND abs(r) >= 0.80
"""


REDUNDANT_FEATURE_PAIRS_SQL = _redundant_sql()
