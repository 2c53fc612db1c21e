"""Search pages, profile reports, fuel reports and delivery histories, with their reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.operators import cleaning, features, marts, reports
from fleetlake.plans.common import CLEAN_CTE, open_tables, utc_date_sql
from fleetlake.plans.marts import DIM_DRIVER_SQL, DIM_ROUTE_SQL, DIM_VEHICLE_SQL, star_schema_load
from fleetlake.sources.schemas import TABLE_NAMES
from fleetlake.sources.sinks import run_folder, write_parquet


def catalogue_search_page(spark: SparkSession, base_dir: str, skip: int = 0, limit: int = 50, **wanted) -> DataFrame:
    """One page of the consignees, drivers, routes and vehicles that match; see ``reports.search_catalogues``."""
    t = open_tables(spark, base_dir)
    found = reports.search_catalogues(reports.catalogue_entries(t.consignees, t.drivers, t.routes, t.vehicles), **wanted)
    order = [F.col("catalogo"), F.col("codigo"), F.col("_id")]
    return reports.page(found, order, skip, limit).select("posicion", "catalogo", "_id", "codigo", "nombre", "total")


def incident_search_page(spark: SparkSession, base_dir: str, skip: int = 0, limit: int = 50, **wanted) -> DataFrame:
    """One page of the incidents that match, newest first; see ``reports.search_incidents``."""
    found = reports.search_incidents(open_tables(spark, base_dir).incidents, **wanted)
    return reports.page(found, [F.col("fecha_hora_inicio").desc(), F.col("_id")], skip, limit).select(
        "posicion", "_id", "folio_incidente", "tipo", "severidad", "viaje_id", "fecha_hora_inicio",
        F.col("fecha_hora_fin").isNull().alias("abierto"), "total")


def fuel_load_search_page(spark: SparkSession, base_dir: str, skip: int = 0, limit: int = 50, **wanted) -> DataFrame:
    """One page of the fuel loads that match, newest first; see ``reports.search_fuel_loads``."""
    found = reports.search_fuel_loads(open_tables(spark, base_dir).fuel_loads, **wanted)
    return reports.page(found, [F.col("fecha").desc(), F.col("_id")], skip, limit).select(
        "posicion", "_id", "folio_carga", "vehiculo_id", "estacion", "fecha", "litros",
        (F.col("litros") * F.col("precio_por_litro")).alias("costo_total"), "total")


def driver_profile_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Punctuality of every driver next to the mean of all drivers."""
    t = open_tables(spark, base_dir)
    return reports.driver_profiles(marts.dim_driver(t.drivers, cleaning.ok_deliveries(t.deliveries)), t.trips)


def route_profile_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Operating figures of every route next to the mean delay of all routes."""
    t = open_tables(spark, base_dir)
    return reports.route_profiles(
        marts.dim_route(t.routes, cleaning.ok_deliveries(t.deliveries), t.trips, t.incidents))


def vehicle_profile_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fuel efficiency of every vehicle against its nominal value and the fleet's mean."""
    t = open_tables(spark, base_dir)
    return reports.vehicle_profiles(marts.vehicle_metrics(t.vehicles, t.trips, t.fuel_loads, t.maintenance_orders))


def fuel_by_vehicle(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Fuel consumption and cost per vehicle; one row of totals over all loads is written as ``totales``."""
    t = open_tables(spark, base_dir)
    derived = features.fuel_load_derivations(t.fuel_loads)
    write_parquet(reports.fuel_totals(derived), f"{output_dir or run_folder(spark, 'fuel_by_vehicle')}/totales")
    return reports.fuel_by_vehicle(derived, t.vehicles)


def fuel_maintenance_facts(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the fuel and maintenance facts, marked by whether date and vehicle are in their dimensions."""
    t = open_tables(spark, base_dir)
    out = output_dir or run_folder(spark, "fuel_maintenance_facts")
    calendar = marts.dim_time(cleaning.dedupe_deliveries(t.deliveries))
    facts = {"hecho_consumo_combustible": reports.fuel_fact(features.fuel_load_derivations(t.fuel_loads)),
             "hecho_mantenimiento": reports.maintenance_fact(t.maintenance_orders)}
    for name, fact in facts.items():
        fact = reports.mark_known(fact, "fecha_id", calendar, "en_dim_tiempo")
        write_parquet(reports.mark_known(fact, "vehiculo_id", t.vehicles, "en_dim_vehiculo"), f"{out}/{name}")
    fuel, services = (spark.read.parquet(f"{out}/{name}") for name in facts)
    return fuel.unionByName(services)


def route_delay_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """How late the route of every delivery ran on earlier days: a feature that knows nothing of the future."""
    return reports.route_delay_history(open_tables(spark, base_dir).deliveries)


def planned_time_defaults(spark: SparkSession, base_dir: str) -> DataFrame:
    """Planned departure and default arrival estimate of every delivery."""
    t = open_tables(spark, base_dir)
    return reports.planned_times(t.deliveries, t.trips, t.routes)


def warehouse_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the star schema and count the rows of every operational and analytical table."""
    loaded = star_schema_load(spark, base_dir)
    t = open_tables(spark, base_dir)
    counts = loaded.select(F.lit("ANALITICA").alias("grupo"), F.col("table").alias("tabla"),
                           F.col("n_rows").alias("n_filas"))
    for name in TABLE_NAMES:
        counts = counts.unionByName(t[name].agg(F.count(F.lit(1)).alias("n_filas")).select(
            F.lit("OPERATIVA").alias("grupo"), F.lit(name).alias("tabla"), "n_filas"))
    fact_rows = F.max(F.when(F.col("tabla") == "hecho_entrega", F.col("n_filas"))).over(Window.partitionBy())
    return counts.select("grupo", "tabla", "n_filas",
                         F.sum("n_filas").over(Window.partitionBy("grupo")).alias("total_grupo"),
                         (fact_rows > 0).alias("etl_ejecutado"))


CATALOGUE_SEARCH_SQL = """
WITH e AS (
  SELECT 'CLIENTES' AS catalogo, _id, codigo_cliente AS codigo, nombre, activo FROM consignees
  UNION ALL SELECT 'OPERADORES', _id, codigo_operador, nombre_completo, activo FROM drivers
  UNION ALL SELECT 'RUTAS', _id, codigo_ruta, nombre, activo FROM routes
  UNION ALL SELECT 'VEHICULOS', _id, codigo_vehiculo, marca || ' ' || modelo, activo FROM vehicles)
SELECT row_number() OVER (ORDER BY catalogo, codigo NULLS FIRST, _id) AS posicion, catalogo, _id, codigo, nombre,
       count(*) OVER () AS total
FROM e WHERE coalesce(activo, true) QUALIFY posicion <= 50
"""

INCIDENT_SEARCH_SQL = """
SELECT row_number() OVER (ORDER BY fecha_hora_inicio DESC NULLS LAST, _id) AS posicion, _id, folio_incidente, tipo,
       severidad, viaje_id, fecha_hora_inicio, fecha_hora_fin IS NULL AS abierto, count(*) OVER () AS total
FROM incidents QUALIFY posicion <= 50
"""

FUEL_LOAD_SEARCH_SQL = """
SELECT row_number() OVER (ORDER BY fecha DESC NULLS LAST, _id) AS posicion, _id, folio_carga, vehiculo_id, estacion,
       fecha, litros, litros * precio_por_litro AS costo_total, count(*) OVER () AS total
FROM fuel_loads QUALIFY posicion <= 50
"""

DRIVER_PROFILE_SQL = f"""
WITH d AS ({DIM_DRIVER_SQL}),
m AS (SELECT avg(porcentaje_entregas_a_tiempo) AS media FROM d),
t AS (SELECT operador_id, count(*) AS n FROM trips GROUP BY 1),
p AS (SELECT d._id, codigo_operador, nombre_completo, estado, coalesce(t.n, 0) AS viajes_registrados,
             entregas_medibles, retraso_medio_min, porcentaje_entregas_a_tiempo, media AS promedio_flotilla,
             porcentaje_entregas_a_tiempo - media AS diferencia
      FROM d CROSS JOIN m LEFT JOIN t ON t.operador_id = d._id)
SELECT *, CASE WHEN diferencia IS NULL THEN 'SIN_DATOS' WHEN diferencia >= 2 THEN 'SOBRE_LA_MEDIA'
               WHEN diferencia <= -2 THEN 'BAJO_LA_MEDIA' ELSE 'EN_LA_MEDIA' END AS banda FROM p
"""

ROUTE_PROFILE_SQL = f"""
WITH d AS ({DIM_ROUTE_SQL}),
m AS (SELECT avg(retraso_medio_min) AS media FROM d),
p AS (SELECT _id, codigo_ruta, zona, numero_paradas, distancia_total_km, entregas, retraso_medio_min,
             pct_entregas_retrasadas, incidentes_por_viaje, media AS retraso_flotilla_min,
             retraso_medio_min - media AS diferencia_min FROM d CROSS JOIN m)
SELECT *, CASE WHEN diferencia_min IS NULL THEN 'SIN_DATOS' WHEN diferencia_min >= 1 THEN 'SOBRE_LA_MEDIA'
               WHEN diferencia_min <= -1 THEN 'BAJO_LA_MEDIA' ELSE 'EN_LA_MEDIA' END AS banda FROM p
"""

VEHICLE_PROFILE_SQL = f"""
WITH d AS ({DIM_VEHICLE_SQL}),
m AS (SELECT avg(rendimiento_real_km_l) AS media FROM d),
p AS (SELECT d._id, d.codigo_vehiculo, v.placa, v.tipo_vehiculo, km_recorridos, n_cargas, costo_total_por_km,
             v.rendimiento_nominal_km_l, rendimiento_real_km_l, media AS rendimiento_flotilla_km_l,
             CASE WHEN v.rendimiento_nominal_km_l <> 0 THEN
               100.0 * (rendimiento_real_km_l - v.rendimiento_nominal_km_l) / v.rendimiento_nominal_km_l
             END AS desviacion_pct
      FROM d JOIN vehicles v ON v._id = d._id CROSS JOIN m)
SELECT *, CASE WHEN desviacion_pct IS NULL THEN 'SIN_DATOS' WHEN desviacion_pct >= -5 THEN 'EN_LINEA'
               WHEN desviacion_pct >= -15 THEN 'POR_DEBAJO' ELSE 'MUY_POR_DEBAJO' END AS banda FROM p
"""

FUEL_DISTANCE_CTE = """
loads AS (SELECT *, odometro_km - lag(odometro_km) OVER (PARTITION BY vehiculo_id ORDER BY fecha NULLS FIRST, _id) AS km
          FROM fuel_loads)"""

FUEL_BY_VEHICLE_SQL = f"""
WITH {FUEL_DISTANCE_CTE},
s AS (SELECT vehiculo_id, count(*) AS cargas, sum(litros) AS litros, sum(litros * precio_por_litro) AS costo,
             coalesce(sum(km), 0) AS km FROM loads GROUP BY 1),
r AS (SELECT s.*, codigo_vehiculo, placa, CASE WHEN litros > 0 THEN km / litros END AS rendimiento_km_l,
             CASE WHEN km > 0 THEN costo / km END AS costo_por_km
      FROM s JOIN vehicles v ON v._id = s.vehiculo_id)
SELECT CAST(row_number() OVER (ORDER BY costo DESC NULLS LAST, vehiculo_id) AS INTEGER) AS rango, vehiculo_id,
       codigo_vehiculo, placa, cargas, litros, costo, km, rendimiento_km_l, costo_por_km,
       coalesce(vehiculo_id = (SELECT vehiculo_id FROM r WHERE rendimiento_km_l <> 0
                               ORDER BY rendimiento_km_l, vehiculo_id LIMIT 1), false) AS peor_rendimiento
FROM r
"""

FUEL_MAINTENANCE_FACTS_SQL = f"""
WITH {FUEL_DISTANCE_CTE},
f AS (
  SELECT 'COMBUSTIBLE' AS hecho, _id, {utc_date_sql('fecha')} AS dia, vehiculo_id, litros * precio_por_litro AS costo,
         litros, km AS km_desde_carga_anterior, CASE WHEN litros <> 0 THEN km / litros END AS rendimiento_km_l,
         CAST(NULL AS INTEGER) AS duracion_dias FROM loads
  UNION ALL
  SELECT 'MANTENIMIENTO', _id, {utc_date_sql('fecha_realizada')}, vehiculo_id, costo, NULL, NULL, NULL,
         CAST(greatest(floor((epoch_us(fecha_realizada) - epoch_us(fecha_programada)) / 86400000000.0), 0) AS INTEGER)
  FROM maintenance_orders WHERE estatus = 'REALIZADO' AND fecha_realizada IS NOT NULL)
SELECT hecho, _id, CAST(strftime(dia, '%Y%m%d') AS INTEGER) AS fecha_id, vehiculo_id, costo, litros,
       km_desde_carga_anterior, rendimiento_km_l, duracion_dias,
       coalesce(dia IN (SELECT {utc_date_sql('fecha')} FROM deliveries WHERE fecha IS NOT NULL), false) AS en_dim_tiempo,
       coalesce(vehiculo_id IN (SELECT _id FROM vehicles), false) AS en_dim_vehiculo
FROM f
"""

ROUTE_DELAY_HISTORY_SQL = f"""
WITH {CLEAN_CTE},
l AS (SELECT _id, ruta_id, {utc_date_sql('fecha')} AS dia FROM labelled),
o AS (SELECT ruta_id, {utc_date_sql('fecha')} AS dia, count(*) AS n, sum(retraso_min) AS s,
             sum(CASE WHEN retraso_min > 15 THEN 1 ELSE 0 END) AS late FROM ok GROUP BY 1, 2)
SELECT l._id, any_value(l.ruta_id) AS ruta_id, CAST(coalesce(sum(o.n), 0) AS BIGINT) AS entregas_previas,
       sum(o.s) / sum(o.n) AS retraso_historico_min, 100.0 * sum(o.late) / sum(o.n) AS pct_retrasadas_previas
FROM l LEFT JOIN o ON o.ruta_id = l.ruta_id AND o.dia < l.dia GROUP BY l._id
"""

WAREHOUSE_INVENTORY_SQL = f"""
WITH {CLEAN_CTE},
n AS (
  {' UNION ALL '.join(f"SELECT 'OPERATIVA' AS grupo, '{name}' AS tabla, count(*) AS n_filas FROM {name}"
                      for name in TABLE_NAMES)}
  UNION ALL SELECT 'ANALITICA', 'hecho_entrega', count(*) FROM labelled
  UNION ALL SELECT 'ANALITICA', 'dim_tiempo', count(DISTINCT {utc_date_sql('fecha')}) FROM labelled
  UNION ALL SELECT 'ANALITICA', 'dim_cliente', count(*) FROM consignees
  UNION ALL SELECT 'ANALITICA', 'dim_vehiculo', count(*) FROM vehicles
  UNION ALL SELECT 'ANALITICA', 'dim_operador', count(*) FROM drivers
  UNION ALL SELECT 'ANALITICA', 'dim_ruta', count(*) FROM routes)
SELECT grupo, tabla, n_filas, CAST(sum(n_filas) OVER (PARTITION BY grupo) AS BIGINT) AS total_grupo,
       (SELECT count(*) > 0 FROM labelled) AS etl_ejecutado
FROM n
"""
