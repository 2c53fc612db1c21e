"""The whole batch from raw tables to the published warehouse, with the checks and the figures of every stage."""

from __future__ import annotations

import time
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fleetlake import config
from fleetlake.functions.columns import col
from fleetlake.ml.supervised import SCENARIOS
from fleetlake.operators import cleaning
from fleetlake.plans.common import CLEAN_CTE, WAREHOUSE, open_tables
from fleetlake.plans.features import DELIVERY_CONTEXT_FEATURES_SQL, DELIVERY_TIME_FEATURES_SQL
from fleetlake.plans.marts import DIM_ROUTE_SQL, DIM_VEHICLE_SQL, DIMENSION_KEYS, dimension_tables, fact_table
from fleetlake.sources.published import area_of
from fleetlake.sources.sinks import stamp_provenance, write_parquet

# Plausible fuel efficiency of a truck in km per litre.
EFFICIENCY_RANGE = (2.0, 20.0)

CHECKS = "etapa string, verificacion string, n_fallas bigint"
STAGES = "etapa string, tabla string, filas bigint, segundos double"


def _outside(column: str, catalogue: tuple[str, ...]) -> Column:
    return F.coalesce(~F.col(column).isin(*catalogue), F.lit(False))


def _count(stage: str, **failures: Column) -> list[Column]:
    return [F.count_if(condition).alias(f"{stage}.{name}") for name, condition in failures.items()]


def _listed(counts: DataFrame) -> DataFrame:
    """(etapa, verificacion, n_fallas) rows of a one-row frame whose columns are named stage.check."""
    pairs = [F.struct(F.lit(name.split(".")[0]).alias("etapa"), F.lit(name.split(".")[1]).alias("verificacion"),
                      col(F.col(f"`{name}`")).cast("long").alias("n_fallas")) for name in counts.columns]
    return counts.select(F.inline(F.array(*pairs)))


def stage_checks(clean: DataFrame, fact: DataFrame, dimensions: dict[str, DataFrame]) -> DataFrame:
    """How many rows break each rule of cleaning, transformation, enrichment and load."""
    keys = list(config.DELIVERY_BUSINESS_KEY)
    surplus = clean.groupBy(*keys).count().agg(F.sum(F.col("count") - 1).alias("LIMPIEZA.DUPLICADOS"))
    labels = clean.agg(*_count(
        "LIMPIEZA", OK_INCOMPLETA=(F.col("calidad_dato") == cleaning.OK) & F.col("retraso_min").isNull(),
        FUERA_CATALOGO=_outside("estatus", config.DELIVERY_STATUSES) | _outside("causa_retraso", config.DELAY_CAUSES)))
    lost = clean.join(fact.select("_id"), "_id", "left_anti").agg(F.count(F.lit(1)).alias("TRANSFORMACION.FILAS_PERDIDAS"))
    numeric, categorical = SCENARIOS["EN_RUTA"]
    incomplete = reduce(Column.__or__, [F.col(name).isNull() for name in [*numeric, *categorical]])
    features = fact.agg(*_count("TRANSFORMACION", FEATURES_NULAS=(F.col("calidad_dato") == cleaning.OK) & incomplete))
    efficiency = F.col("rendimiento_real_km_l")
    vehicles = dimensions["dim_vehiculo"].agg(*_count(
        "ENRIQUECIMIENTO", RENDIMIENTO_NULO=efficiency.isNull(), RENDIMIENTO_RANGO=~efficiency.between(*EFFICIENCY_RANGE)))
    routes = dimensions["dim_ruta"].agg(*_count("ENRIQUECIMIENTO", RUTA_SIN_PERFIL=F.col("entregas").isNull()))
    orphans, found = fact.select(*DIMENSION_KEYS.values()), []
    for name, key in DIMENSION_KEYS.items():
        members = dimensions[name].select(F.col("_id").alias(f"_{key}")).distinct()
        orphans = orphans.join(members, F.col(key) == F.col(f"_{key}"), "left")
        found.append(F.col(key).isNotNull() & F.col(f"_{key}").isNull())
    orphans = orphans.agg(*_count("CARGA", HUERFANOS=reduce(Column.__or__, found)))
    parts = (surplus.na.fill(0), labels, lost, features, vehicles, routes, orphans)
    return reduce(DataFrame.unionByName, map(_listed, parts))


def etl_run_checks(spark: SparkSession, base_dir: str, output_dir: str | None = None, dry_run: bool = False) -> DataFrame:
    """Run the batch and return one row per check: (etapa, verificacion, n_fallas, ok).

    Failed checks are reported and stop nothing. Each stage works on what the
    stage before wrote; the version with all tables, the checks (``verificaciones``)
    and the rows and seconds of every table (``etapas``) is published at the end.
    A dry run writes nothing: tables are held by the executors while they are
    checked, and a lost one is computed again.
    """
    t = open_tables(spark, base_dir)
    area = area_of(spark, WAREHOUSE, base_dir, output_dir)
    version = area.new_version()
    stages, held = [], []

    def keep(stage: str, name: str, df: DataFrame, partition_by: tuple[str, ...] = ()) -> DataFrame:
        started, rows = time.monotonic(), Observation()
        if dry_run:
            df = df.persist()
            held.append(df)
            count = df.count()
        else:
            write_parquet(df.observe(rows, F.count(F.lit(1)).alias("n")), area.path(version, name), partition_by)
            df, count = area.read(name, version), rows.get["n"]
        stages.append((stage, name, count, time.monotonic() - started))
        return df

    clean = keep("LIMPIEZA", "entregas_limpias", cleaning.clean_deliveries(t.deliveries))
    fact = keep("TRANSFORMACION", "hecho_entrega", fact_table(t, clean), ("anio", "mes"))
    dimensions = {name: keep("ENRIQUECIMIENTO", name, stamp_provenance(df))
                  for name, df in dimension_tables(t, clean).items()}
    # One row for each check, so that the result outlives the tables of a dry run.
    found = stage_checks(clean, fact, dimensions).collect()
    for df in held:
        df.unpersist()
    checks = spark.createDataFrame(found, CHECKS).withColumn("ok", F.col("n_fallas") == 0)
    if not dry_run:
        write_parquet(checks, area.path(version, "verificaciones"))
        write_parquet(spark.createDataFrame(stages, STAGES), area.path(version, "etapas"))
        area.publish(version)
    return checks


ETL_RUN_CHECKS_SQL = f"""
WITH {CLEAN_CTE},
c AS (SELECT * EXCLUDE (causa_retraso),
             CASE WHEN causa_retraso IS NULL AND es_retraso = 0 THEN 'NINGUNA' ELSE causa_retraso END AS causa_retraso
      FROM labelled),
f AS (SELECT ok.orden_parada, ok.tiempo_estimado_min, ok.distancia_km, tf.* EXCLUDE (_id), cf.* EXCLUDE (_id)
      FROM ok JOIN ({DELIVERY_TIME_FEATURES_SQL}) tf USING (_id) JOIN ({DELIVERY_CONTEXT_FEATURES_SQL}) cf USING (_id)),
n AS (
  SELECT 'LIMPIEZA' AS etapa, 'DUPLICADOS' AS verificacion,
         (SELECT count(*) - count(DISTINCT (viaje_id, cliente_id, orden_parada)) FROM c) AS n_fallas
  UNION ALL SELECT 'LIMPIEZA', 'OK_INCOMPLETA', (SELECT count(*) FROM ok WHERE retraso_min IS NULL)
  UNION ALL SELECT 'LIMPIEZA', 'FUERA_CATALOGO', (SELECT count(*) FROM c
    WHERE estatus NOT IN {config.DELIVERY_STATUSES} OR causa_retraso NOT IN {config.DELAY_CAUSES})
  UNION ALL SELECT 'TRANSFORMACION', 'FILAS_PERDIDAS', 0
  UNION ALL SELECT 'TRANSFORMACION', 'FEATURES_NULAS', (SELECT count(*) FROM f
    WHERE {' OR '.join(f'{name} IS NULL' for part in SCENARIOS['EN_RUTA'] for name in part)})
  UNION ALL SELECT 'ENRIQUECIMIENTO', 'RENDIMIENTO_NULO',
    (SELECT count(*) FROM ({DIM_VEHICLE_SQL}) WHERE rendimiento_real_km_l IS NULL)
  UNION ALL SELECT 'ENRIQUECIMIENTO', 'RENDIMIENTO_RANGO',
    (SELECT count(*) FROM ({DIM_VEHICLE_SQL}) WHERE rendimiento_real_km_l NOT BETWEEN 2 AND 20)
  UNION ALL SELECT 'ENRIQUECIMIENTO', 'RUTA_SIN_PERFIL', (SELECT count(*) FROM ({DIM_ROUTE_SQL}) WHERE entregas IS NULL)
  UNION ALL SELECT 'CARGA', 'HUERFANOS', (SELECT count(*) FROM c
    WHERE cliente_id NOT IN (SELECT _id FROM consignees) OR vehiculo_id NOT IN (SELECT _id FROM vehicles)
       OR operador_id NOT IN (SELECT _id FROM drivers) OR ruta_id NOT IN (SELECT _id FROM routes)))
SELECT etapa, verificacion, n_fallas, n_fallas = 0 AS ok FROM n
"""
