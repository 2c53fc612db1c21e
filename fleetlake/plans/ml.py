"""Machine-learning jobs: split, training, scoring and route clustering."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake import config
from fleetlake.ml import clustering, scoring, split, supervised
from fleetlake.operators import cleaning, features, marts
from fleetlake.plans.common import open_tables
from fleetlake.sources.published import area_of
from fleetlake.sources.sinks import run_folder, shared_dir, write_parquet

CLASSIFIER_COLUMNS = ("escenario string, modelo string, n_train bigint, n_test bigint, accuracy double, "
                      "precision double, recall double, f1 double, roc_auc double, ganador boolean")
# The last of the six months of activity begins here.
LATER_FROM = _dt.datetime(2026, 2, 1, tzinfo=_dt.timezone.utc)
REGRESSOR_COLUMNS = ("escenario string, modelo string, n_train bigint, n_test bigint, rmse double, mae double, "
                     "r2 double, ganador boolean")


def train_test_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stratified 80/20 assignment of OK deliveries (seed 42), independent of partitioning."""
    t = open_tables(spark, base_dir)
    ok = cleaning.ok_deliveries(t.deliveries).withColumn("es_retraso", (F.col("retraso_min") > 15).cast("int"))
    return split.stratified_split(ok.select("_id", "es_retraso"), "es_retraso").select("_id", "es_retraso",
                                                                                         "conjunto")


def delay_classifier_training(spark: SparkSession, base_dir: str, output_dir: str | None = None,
                              validate: bool = True) -> DataFrame:
    """Compare four late-delivery classifiers per scenario; persist and register the best by F1.

    Side output in this run's folder: the winners' 5-fold cross-validated F1
    (mean and standard deviation). The importances of all variables and the
    test rows with their predictions are stored with each model.
    """
    t = open_tables(spark, base_dir)
    shared = shared_dir(spark)
    frame = supervised.training_frame(t).persist()
    rows, cards, cvs = supervised.train_classifiers(frame, shared, source=base_dir, validate=validate)
    frame.unpersist()
    supervised.upsert_cards(spark, shared, cards)
    out = output_dir or run_folder(spark, "delay_classifier_training")
    result = spark.createDataFrame(rows, CLASSIFIER_COLUMNS)
    write_parquet(result, f"{out}/comparacion")
    write_parquet(spark.createDataFrame(cvs, "escenario string, modelo string, metrica string, media double, "
                                             "desviacion double"), f"{out}/validacion_cruzada")
    return spark.read.parquet(f"{out}/comparacion")


def delay_regressor_training(spark: SparkSession, base_dir: str, output_dir: str | None = None,
                             validate: bool = True) -> DataFrame:
    """Compare delay regressors per scenario against the mean baseline; persist and register the best RMSE."""
    t = open_tables(spark, base_dir)
    shared = shared_dir(spark)
    frame = supervised.training_frame(t).persist()
    rows, cards, bands, cvs = supervised.train_regressors(frame, shared, source=base_dir, validate=validate)
    out = output_dir or run_folder(spark, "delay_regressor_training")
    for i, b in enumerate(bands):
        write_parquet(b, f"{out}/errores_por_banda/{i}")
    frame.unpersist()
    supervised.upsert_cards(spark, shared, cards)
    result = spark.createDataFrame(rows, REGRESSOR_COLUMNS)
    write_parquet(result, f"{out}/comparacion")
    write_parquet(spark.createDataFrame(cvs, "escenario string, modelo string, metrica string, media double, "
                                             "desviacion double"), f"{out}/validacion_cruzada")
    return spark.read.parquet(f"{out}/comparacion")


TRAININGS = {"CLASIFICACION": delay_classifier_training, "REGRESION": delay_regressor_training}


def registered_cards(spark: SparkSession, base_dir: str, kinds: tuple[str, ...] = tuple(TRAININGS)) -> DataFrame:
    """The newest cards of a folder's models; kinds that were never trained on it are trained first."""
    shared = shared_dir(spark)

    def cards() -> DataFrame | None:
        registry = supervised.latest_registry(spark, shared)
        return None if registry is None else registry.where((F.col("fuente") == base_dir) & F.col("tipo").isin(*kinds))

    registry = cards()
    known = set() if registry is None else {row["nombre"] for row in registry.select("nombre").collect()}
    for kind in kinds:
        if not {supervised.model_name(kind, name) for name in supervised.SCENARIOS} <= known:
            # Cross-validation only measures the winner; it does not change which model is stored.
            TRAININGS[kind](spark, base_dir, validate=False)
    return cards()


def model_registry_cards(spark: SparkSession, base_dir: str) -> DataFrame:
    """One card per registered model, with the winner's test metrics and whether the stored model can be loaded."""
    cards = registered_cards(spark, base_dir)
    loadable = spark.createDataFrame(
        [(row["archivo"], supervised.is_loadable(row["archivo"])) for row in cards.select("archivo").collect()],
        "archivo string, disponible boolean")
    return cards.join(loadable, "archivo").select(
        "nombre", "tipo", "escenario", "modelo", "variable_objetivo", "metricas", "n_train", "n_test", "n_variables",
        "semilla", "umbral_retraso_min", "archivo", "disponible", "fecha_entrenamiento")


def scenario_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test metrics of the en-route winners against the planning winners, metric by metric."""
    metrics = registered_cards(spark, base_dir).select("tipo", "escenario", F.explode("metricas").alias("metrica", "valor"))
    sides = metrics.groupBy("tipo", "metrica").agg(*[F.max(F.when(F.col("escenario") == name, F.col("valor"))).alias(name.lower())
                                                     for name in supervised.SCENARIOS])
    gain = F.col("en_ruta") - F.col("planeacion")
    better = F.when(F.col("metrica").isin("rmse", "mae"), gain < 0).otherwise(gain > 0)
    return sides.select("tipo", "metrica", "planeacion", "en_ruta", gain.alias("ganancia"), better.alias("mejora"))


def feature_importances(spark: SparkSession, base_dir: str) -> DataFrame:
    """All encoded variables of the stored late-delivery classifiers, ranked by importance per scenario."""
    cards = registered_cards(spark, base_dir, ("CLASIFICACION",)).select("archivo").collect()
    return spark.read.parquet(*[supervised.beside_model(row["archivo"], "importancias") for row in cards])


def test_set_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Actual and predicted delay of every delivery held out from the en-route regressor."""
    card = registered_cards(spark, base_dir, ("REGRESION",)).where("escenario = 'EN_RUTA'").first()
    held_out = spark.read.parquet(supervised.beside_model(card["archivo"], "prueba"))
    return held_out.select("_id", F.col("label").alias("retraso_min"), F.col("prediction").alias("prediccion_min"),
                           (F.col("prediction") - F.col("label")).alias("error_min"))


def temporal_model_evaluation(spark: SparkSession, base_dir: str, corte: _dt.datetime = LATER_FROM) -> DataFrame:
    """How the winning models do on deliveries from ``corte`` on when fitted on the earlier ones, next to the random split."""
    cards = registered_cards(spark, base_dir).collect()
    frame = supervised.training_frame(open_tables(spark, base_dir)).persist()
    rows = supervised.test_on_the_future(frame, cards, corte)
    frame.unpersist()
    return spark.createDataFrame(rows, supervised.TEMPORAL_COLUMNS)


def _scored(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    t = open_tables(spark, base_dir)
    models = scoring.load_models(registered_cards(spark, base_dir))
    frame = scoring.with_missing(supervised.with_model_features(scoring.pending_with_scenario(t), t)).persist()
    out = output_dir or run_folder(spark, "batch_delay_scoring")
    rejects = frame.where(F.size("faltantes") > 0).select("_id", "folio_entrega", "escenario", "faltantes")
    rejects.write.mode("append").parquet(f"{out}/rechazadas")
    scored = scoring.score(frame, models)
    (scored.withColumn("modelo_clasificacion", F.concat(F.lit("clasificacion_retraso_"), F.lower("escenario")))
           .withColumn("modelo_regresion", F.concat(F.lit("regresion_retraso_"), F.lower("escenario")))
           .withColumn("umbral", F.lit(0.5)).withColumn("fecha_prediccion", F.current_timestamp())
           .write.mode("append").parquet(f"{out}/predicciones"))
    frame.unpersist()
    return spark.read.parquet(f"{out}/predicciones")


def batch_delay_scoring(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Late probability, expected minutes and risk band for every pending delivery; rejects written aside."""
    return _scored(spark, base_dir, output_dir).select("_id", "escenario", "probabilidad_retraso",
                                                       "retraso_estimado_min", "riesgo")


def top_risk_pending_deliveries(spark: SparkSession, base_dir: str, limite: int = 20) -> DataFrame:
    """The pending deliveries with the highest predicted late probability."""
    scored = _scored(spark, base_dir)
    order = [F.col("probabilidad_retraso").desc(), F.col("_id").asc()]
    top = scored.orderBy(*order).limit(int(limite))
    return top.withColumn("rango", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "rango", "_id", "folio_entrega", "escenario", "probabilidad_retraso", "riesgo")


def _route_profiles(t) -> DataFrame:
    ok = cleaning.ok_deliveries(t.deliveries)
    return marts.dim_route(t.routes, ok, t.trips, t.incidents)


def route_pca_variance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Explained variance of the six standardised route variables per principal component."""
    t = open_tables(spark, base_dir)
    z = clustering.standardise(_route_profiles(t))
    model, _ = clustering.fit_pca(z)
    return clustering.pca_variance_table(spark, model)


def route_component_loadings(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the two components of the route plane measure: weight and effect of every profile variable."""
    return clustering.component_loadings(_route_profiles(open_tables(spark, base_dir)))


def _k_rows(spark, rows) -> DataFrame:
    return spark.createDataFrame(
        [(r["k"], r["inercia"], r["silueta"], r["grupo_menor"], r["valido"], r["reduccion_pct"], r["codo"],
          r["elegido"]) for r in rows],
        "k int, inercia double, silueta double, grupo_menor int, valido boolean, reduccion_pct double, "
        "codo boolean, elegido boolean")


def route_k_selection(spark: SparkSession, base_dir: str) -> DataFrame:
    """k-means on the route component plane for k = 2..8 with the chosen k and the elbow."""
    t = open_tables(spark, base_dir)
    points = clustering.project(clustering.standardise(_route_profiles(t))).cache()
    rows, _, _ = clustering.evaluate_k(points)
    return _k_rows(spark, rows)


def route_clustering(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Route groups on the component plane with silhouettes; assignment, k table and group catalogue are published."""
    t = open_tables(spark, base_dir)
    profiles = _route_profiles(t).cache()
    points = clustering.project(clustering.standardise(profiles)).cache()
    rows, fits, k = clustering.evaluate_k(points)
    _, assigned, sil = fits[k]
    result = assigned.join(sil, "_id").select("_id", "grupo", "silueta", "componente_1", "componente_2",
                                              F.lit(k).alias("k"))
    area = area_of(spark, "route_clustering", base_dir, output_dir)
    version = area.new_version()
    write_parquet(result, area.path(version, "clusters_rutas"))
    written = area.read("clusters_rutas", version)
    write_parquet(clustering.group_catalogue(written.join(profiles, "_id")), area.path(version, "catalogo_grupos"))
    write_parquet(_k_rows(spark, rows), area.path(version, "seleccion_k"))
    write_parquet(written.groupBy("grupo").agg(F.sort_array(F.collect_list("_id")).alias("rutas"), *[
        F.avg(name).alias(name) for name in ("componente_1", "componente_2", "silueta")]), area.path(version, "plano_grupos"))
    area.publish(version)
    return written


def route_group_catalogue(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Name, advice, routes, zones and mean profile of every route group."""
    route_clustering(spark, base_dir, output_dir)
    return area_of(spark, "route_clustering", base_dir, output_dir).read("catalogo_grupos")


def vehicle_clustering(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Vehicles as efficient, average or problem units, for the renewal of the fleet; the assignment is published."""
    t = open_tables(spark, base_dir)
    late = cleaning.ok_deliveries(t.deliveries).groupBy(F.col("vehiculo_id").alias("_id")).agg(
        (100.0 * F.avg((F.col("retraso_min") > config.LATE_THRESHOLD_MIN).cast("double"))).alias("pct_retrasadas"))
    upkeep = features.maintenance_durations(t.maintenance_orders).groupBy(F.col("vehiculo_id").alias("_id")).agg(
        F.count(F.lit(1)).alias("n_mantenimientos"), F.sum("duracion_dias").alias("dias_fuera"))
    metrics = marts.vehicle_metrics(t.vehicles, t.trips, t.fuel_loads, t.maintenance_orders).drop("n_mantenimientos")
    vehicles = (metrics.join(late, "_id", "left").join(upkeep, "_id", "left").na.fill(0, ["n_mantenimientos", "dias_fuera"])
                .select("_id", "codigo_vehiculo", *clustering.VEHICLE_VARIABLES).cache())
    area = area_of(spark, "vehicle_clustering", base_dir, output_dir)
    version = area.new_version()
    write_parquet(vehicles.join(clustering.vehicle_groups(vehicles), "_id").select(
        "_id", "codigo_vehiculo", "perfil", *clustering.VEHICLE_VARIABLES), area.path(version, "grupos_vehiculos"))
    area.publish(version)
    return area.read("grupos_vehiculos", version)
