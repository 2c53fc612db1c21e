"""Analytical report jobs over the cleaned deliveries and the fleet tables."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake import config
from fleetlake.functions.columns import is_active, minutes_1dp, upper_trim
from fleetlake.operators import analytics, cleaning, features, marts
from fleetlake.plans.common import CLEAN_CTE, measurable_deliveries, open_tables, utc_date_sql, utc_hour_sql


def _vehicle_metrics(t):
    return marts.vehicle_metrics(t.vehicles, t.trips, t.fuel_loads, t.maintenance_orders)


def route_ranking(spark: SparkSession, base_dir: str, orden: str = "VOLUMEN", top: int = 10) -> DataFrame:
    """Top routes by volume, mean delay or late share (rate rankings need 50 OK deliveries)."""
    t = open_tables(spark, base_dir)
    return analytics.route_ranking(measurable_deliveries(t), t.routes, orden, top)


def delay_cause_pareto(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pareto of delay causes on late OK deliveries with the vital few."""
    return analytics.cause_pareto(measurable_deliveries(open_tables(spark, base_dir)))


def saturation_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load and mean delay per day-part x weekday cell, with shares and the peak cell."""
    return analytics.saturation_cells(measurable_deliveries(open_tables(spark, base_dir)))


def saturation_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Heat-map table of delivery counts: day-parts by weekdays, fixed order."""
    return analytics.saturation_pivot(measurable_deliveries(open_tables(spark, base_dir)))


def vehicle_performance_ranking(spark: SparkSession, base_dir: str, criterio: str = "COSTO_TOTAL",
                                top: int = 20) -> DataFrame:
    """Vehicle table ranked by a selectable criterion."""
    t = open_tables(spark, base_dir)
    return analytics.vehicle_ranking(analytics.vehicle_table(_vehicle_metrics(t), measurable_deliveries(t)), criterio, top)


def fleet_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row of fleet totals that equal the sums of the per-vehicle rows."""
    t = open_tables(spark, base_dir)
    return analytics.fleet_totals(_vehicle_metrics(t), measurable_deliveries(t))


def operator_performance_ranking(spark: SparkSession, base_dir: str, criterio: str = "ENTREGAS",
                                 top: int = 30) -> DataFrame:
    """Drivers ranked by punctuality, delay or volume, next to the mean over those with at least 50 OK deliveries."""
    t = open_tables(spark, base_dir)
    return analytics.operator_ranking(marts.dim_driver(t.drivers, measurable_deliveries(t)), criterio, top)


def delivery_trend(spark: SparkSession, base_dir: str, agrupacion: str = "SEMANA") -> DataFrame:
    """Weekly (Monday-start) or monthly volume, late count, mean delay and late share."""
    return analytics.trend(measurable_deliveries(open_tables(spark, base_dir)), agrupacion)


def trend_verdict(spark: SparkSession, base_dir: str, agrupacion: str = "SEMANA") -> DataFrame:
    """First third against last third of the trend periods."""
    return analytics.trend_verdict(analytics.trend(measurable_deliveries(open_tables(spark, base_dir)), agrupacion))


def daily_demand_moving_average(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily volume and mean delay with 7-row moving averages, peak day and correlation."""
    return analytics.daily_demand(measurable_deliveries(open_tables(spark, base_dir)))


def delay_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sixty equal-width delay bins with summary statistics."""
    return analytics.delay_histogram(measurable_deliveries(open_tables(spark, base_dir)))


def route_box_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Box statistics of the ten routes with the highest median delay."""
    t = open_tables(spark, base_dir)
    return analytics.route_box_stats(measurable_deliveries(t), t.routes)


def daypart_delay_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and median delay per day-part and per weekday, worst and best marked."""
    return analytics.daypart_distribution(measurable_deliveries(open_tables(spark, base_dir)))


def vehicle_cost_top(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten costliest vehicles split by fuel and maintenance, with the worst efficiency flag."""
    return analytics.vehicle_cost_top(_vehicle_metrics(open_tables(spark, base_dir)))


def days_since_service_at_close(spark: SparkSession, base_dir: str) -> DataFrame:
    """Twelve vehicles longest without service as seen on their last delivery."""
    t = open_tables(spark, base_dir)
    kept = cleaning.dedupe_deliveries(t.deliveries).select("_id", "vehiculo_id", "fecha", "folio_entrega")
    per = features.days_since_maintenance(kept, t.maintenance_orders, t.deliveries)
    return analytics.days_since_service_at_close(per, t.vehicles)


def fuel_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fuel totals per normalised station name."""
    return analytics.fuel_summary(open_tables(spark, base_dir).fuel_loads)


def maintenance_cost_top(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Vehicles with the highest completed-maintenance cost."""
    t = open_tables(spark, base_dir)
    return analytics.maintenance_cost_top(t.maintenance_orders, t.vehicles, k)


def status_counts_zero_filled(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts per catalogue value of each module's status or type, zero-filled."""
    t = open_tables(spark, base_dir)
    parts = [
        analytics.zero_filled_counts(t.deliveries, "estatus", config.DELIVERY_STATUSES, "deliveries.estatus"),
        analytics.zero_filled_counts(t.trips, "estatus", config.TRIP_STATUSES, "trips.estatus"),
        analytics.zero_filled_counts(t.incidents, "tipo", config.INCIDENT_TYPES, "incidents.tipo", "fecha_hora_fin"),
        analytics.zero_filled_counts(t.incidents, "severidad", config.INCIDENT_SEVERITIES, "incidents.severidad",
                                     "fecha_hora_fin"),
        analytics.zero_filled_counts(t.maintenance_orders, "estatus", config.MAINTENANCE_STATUSES,
                                     "maintenance_orders.estatus"),
        analytics.zero_filled_counts(t.vehicles, "estado_operativo", config.VEHICLE_STATES,
                                     "vehicles.estado_operativo"),
        analytics.zero_filled_counts(t.drivers, "estado", config.DRIVER_STATES, "drivers.estado"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def inefficient_units(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vehicles above mean cost and below mean deliveries, with problem flags."""
    t = open_tables(spark, base_dir)
    return analytics.inefficient_units(analytics.vehicle_table(_vehicle_metrics(t), measurable_deliveries(t)), t.vehicles)


def latest_fuel_loads_per_vehicle(spark: SparkSession, base_dir: str, n: int = 100) -> DataFrame:
    """The n most recent fuel loads of every vehicle."""
    fuel = open_tables(spark, base_dir).fuel_loads
    df = analytics.latest_per_key(fuel, "vehiculo_id", [F.col("fecha").desc(), F.col("folio_carga").asc()], n)
    return df.select("vehiculo_id", "posicion", "_id", "fecha", "litros", "odometro_km")


def distinct_places(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sorted distinct stations and consignee municipalities."""
    t = open_tables(spark, base_dir)
    return analytics.distinct_places(t.fuel_loads, t.consignees)


def routes_serving_consignee(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every consignee, the routes whose stop list includes it."""
    t = open_tables(spark, base_dir)
    return analytics.routes_serving_consignee(t.routes, t.consignees)


def zone_route_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per zone: routes, mean route delay, incidents per trip and deliveries."""
    t = open_tables(spark, base_dir)
    return analytics.zone_summary(marts.dim_route(t.routes, measurable_deliveries(t), t.trips, t.incidents))


def free_text_keywords(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of delivery notes and incident descriptions, with the late share or incident type that goes with each."""
    t = open_tables(spark, base_dir)
    return analytics.keyword_counts(cleaning.labelled_deliveries(t.deliveries), t.incidents)


def search_deliveries(deliveries: DataFrame, estatus: str | None = None, fecha_desde=None, fecha_hasta=None,
                      solo_retrasadas: bool = False, texto: str | None = None, skip: int = 0,
                      limit: int = 50) -> DataFrame:
    """One page of filtered deliveries with ``posicion`` and the ``total`` of matching rows."""
    df = deliveries.where(is_active())
    if estatus:
        df = df.where(upper_trim("estatus") == str(estatus).strip().upper())
    if fecha_desde is not None:
        start = _dt.datetime.combine(_as_date(fecha_desde), _dt.time(0, 0, 0), tzinfo=_dt.timezone.utc)
        df = df.where(F.col("fecha") >= F.lit(start))
    if fecha_hasta is not None:
        end = _dt.datetime.combine(_as_date(fecha_hasta), _dt.time(23, 59, 59), tzinfo=_dt.timezone.utc)
        df = df.where(F.col("fecha") <= F.lit(end))
    if solo_retrasadas:
        df = df.where(minutes_1dp("hora_estimada_llegada", "hora_real_llegada") > config.LATE_THRESHOLD_MIN)
    if texto:
        needle = str(texto).lower()
        df = df.where(F.lower(F.col("folio_entrega")).contains(needle)
                      | F.coalesce(F.lower(F.col("nombre_cliente")).contains(needle), F.lit(False))
                      | F.coalesce(F.lower(F.col("placa")).contains(needle), F.lit(False)))
    total = df.agg(F.count(F.lit(1)).alias("total"))
    order = [F.col("fecha").desc(), F.col("orden_parada").asc(), F.col("_id").asc()]
    page = df.orderBy(*order).offset(int(skip)).limit(int(limit))
    page = page.withColumn("posicion", F.row_number().over(Window.orderBy(*order)) + F.lit(int(skip)))
    return page.crossJoin(F.broadcast(total)).select(
        F.col("posicion").cast("long"), "_id", "folio_entrega", "fecha", "orden_parada", "estatus", "total")


def _as_date(v) -> _dt.date:
    if isinstance(v, _dt.datetime):
        return v.date()
    if isinstance(v, _dt.date):
        return v
    return _dt.date.fromisoformat(str(v))


def delivery_search_page(spark: SparkSession, base_dir: str, estatus: str | None = None, fecha_desde=None,
                         fecha_hasta=None, solo_retrasadas: bool = False, texto: str | None = None,
                         skip: int = 0, limit: int = 50) -> DataFrame:
    """Filter, sort and page raw deliveries; total counts every matching row."""
    return search_deliveries(open_tables(spark, base_dir).deliveries, estatus, fecha_desde, fecha_hasta,
                             solo_retrasadas, texto, skip, limit)


# ---------------------------------------------------------------- reference SQL (DuckDB)

ROUTE_RANKING_SQL = f"""
WITH {CLEAN_CTE},
p AS (SELECT ruta_id, count(*) AS entregas, count(DISTINCT viaje_id) AS viajes, avg(retraso_min) AS retraso_medio,
             sum(CASE WHEN retraso_min > 15 THEN 1 ELSE 0 END) AS retrasadas
      FROM ok WHERE ruta_id IS NOT NULL GROUP BY ruta_id)
SELECT CAST(row_number() OVER (ORDER BY p.entregas DESC, r.codigo_ruta NULLS LAST, p.ruta_id) AS INTEGER) AS rango,
       p.ruta_id, r.codigo_ruta, p.entregas, p.viajes, p.retraso_medio, p.retrasadas,
       100.0 * p.retrasadas / p.entregas AS pct_retrasadas,
       CASE WHEN r._id IS NOT NULL THEN
         coalesce(list_sum([coalesce(x.distancia_desde_anterior_km, 0) for x in r.paradas]), 0) END AS distancia_media
FROM p LEFT JOIN routes r ON r._id = p.ruta_id
ORDER BY rango LIMIT 10
"""

DELAY_CAUSE_PARETO_SQL = f"""
WITH {CLEAN_CTE},
a AS (SELECT coalesce(causa_retraso, 'NO REGISTRADA') AS causa, count(*) AS n, avg(retraso_min) AS retraso_medio
      FROM ok WHERE retraso_min > 15 GROUP BY 1),
b AS (SELECT *, 100.0 * n / sum(n) OVER () AS pct FROM a)
SELECT CAST(row_number() OVER (ORDER BY n DESC, causa) AS INTEGER) AS orden, causa, n, retraso_medio, pct,
       sum(pct) OVER (ORDER BY n DESC, causa ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pct_acumulado,
       sum(pct) OVER (ORDER BY n DESC, causa ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - pct < 80 AS vital
FROM b
"""

_CELLS = f"""
cells AS (SELECT *, CASE WHEN h < 7 THEN 'MADRUGADA' WHEN h < 10 THEN 'PICO_MATUTINO' WHEN h < 17 THEN 'VALLE'
                          WHEN h < 20 THEN 'PICO_VESPERTINO' ELSE 'NOCHE' END AS franja_horaria,
                 CASE WHEN h < 7 THEN 1 WHEN h < 10 THEN 2 WHEN h < 17 THEN 3 WHEN h < 20 THEN 4 ELSE 5 END AS fo,
                 isodow({utc_date_sql('fecha')}) - 1 AS dia_semana
          FROM (SELECT *, {utc_hour_sql('hora_estimada_llegada')} AS h FROM ok))"""

SATURATION_CELLS_SQL = f"""
WITH {CLEAN_CTE}, {_CELLS},
a AS (SELECT franja_horaria, min(fo) AS fo, dia_semana, count(*) AS entregas, avg(retraso_min) AS retraso_medio
      FROM cells GROUP BY franja_horaria, dia_semana)
SELECT franja_horaria, dia_semana, entregas, retraso_medio, 100.0 * entregas / sum(entregas) OVER () AS pct_entregas,
       row_number() OVER (ORDER BY entregas DESC, fo, dia_semana) = 1 AS pico
FROM a
"""

SATURATION_PIVOT_SQL = f"""
WITH {CLEAN_CTE}, {_CELLS},
parts AS (SELECT * FROM (VALUES (1, 'MADRUGADA'), (2, 'PICO_MATUTINO'), (3, 'VALLE'), (4, 'PICO_VESPERTINO'),
                                (5, 'NOCHE')) v(orden, franja_horaria))
SELECT p.orden, p.franja_horaria,
       count(c.dia_semana) FILTER (WHERE c.dia_semana = 0) AS d0, count(c.dia_semana) FILTER (WHERE c.dia_semana = 1) AS d1,
       count(c.dia_semana) FILTER (WHERE c.dia_semana = 2) AS d2, count(c.dia_semana) FILTER (WHERE c.dia_semana = 3) AS d3,
       count(c.dia_semana) FILTER (WHERE c.dia_semana = 4) AS d4, count(c.dia_semana) FILTER (WHERE c.dia_semana = 5) AS d5,
       count(c.dia_semana) FILTER (WHERE c.dia_semana = 6) AS d6, count(c.dia_semana) AS total
FROM parts p LEFT JOIN cells c USING (franja_horaria) GROUP BY p.orden, p.franja_horaria
"""

DELIVERY_TREND_SQL = f"""
WITH {CLEAN_CTE}
SELECT CAST(date_trunc('week', {utc_date_sql('fecha')}) AS DATE) AS periodo, count(*) AS entregas,
       sum(CASE WHEN retraso_min > 15 THEN 1 ELSE 0 END) AS retrasadas, avg(retraso_min) AS retraso_medio,
       100.0 * sum(CASE WHEN retraso_min > 15 THEN 1 ELSE 0 END) / count(*) AS pct_retrasadas
FROM ok GROUP BY 1
"""

DAILY_DEMAND_SQL = f"""
WITH {CLEAN_CTE},
d AS (SELECT {utc_date_sql('fecha')} AS dia, count(*) AS entregas, avg(retraso_min) AS retraso_medio FROM ok GROUP BY 1)
SELECT dia, entregas, retraso_medio,
       avg(entregas) OVER (ORDER BY dia ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS entregas_mm7,
       avg(retraso_medio) OVER (ORDER BY dia ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS retraso_mm7,
       row_number() OVER (ORDER BY entregas DESC, dia) = 1 AS pico,
       corr(entregas, retraso_medio) OVER () AS correlacion
FROM d
"""

FLEET_TOTALS_SQL = f"""
WITH {CLEAN_CTE},
tr AS (SELECT vehiculo_id, sum(odometro_final_km - odometro_inicial_km) AS km
       FROM trips WHERE estatus = 'FINALIZADO' AND odometro_final_km > odometro_inicial_km GROUP BY 1),
fl AS (SELECT vehiculo_id, sum(litros) AS l, sum(litros * precio_por_litro) AS c FROM fuel_loads GROUP BY 1),
mt AS (SELECT vehiculo_id, sum(costo) AS c FROM maintenance_orders WHERE estatus = 'REALIZADO' GROUP BY 1),
v AS (SELECT ve._id, ve.estado_operativo, tr.km, fl.c AS fc, mt.c AS mc,
             CASE WHEN fl.l = 0 THEN NULL ELSE tr.km / fl.l END AS r
      FROM vehicles ve LEFT JOIN tr ON tr.vehiculo_id = ve._id LEFT JOIN fl ON fl.vehiculo_id = ve._id
      LEFT JOIN mt ON mt.vehiculo_id = ve._id)
SELECT count(*) AS vehiculos,
       (SELECT count(*) FROM ok WHERE vehiculo_id IN (SELECT _id FROM vehicles)) AS entregas,
       sum(coalesce(km, 0)) AS km_recorridos, sum(coalesce(fc, 0)) AS costo_combustible,
       sum(coalesce(mc, 0)) AS costo_mantenimiento, sum(coalesce(fc, 0) + coalesce(mc, 0)) AS costo_total_operacion,
       sum(coalesce(fc, 0) + coalesce(mc, 0)) / count(*) AS costo_medio_por_vehiculo,
       avg(CASE WHEN r <> 0 THEN r END) AS rendimiento_medio,
       count(*) FILTER (WHERE estado_operativo = 'EN_MANTENIMIENTO') AS en_mantenimiento
FROM v
"""

FUEL_SUMMARY_SQL = """
WITH n AS (SELECT *, NULLIF(regexp_replace(trim(estacion), ' +', ' ', 'g'), '') AS nm FROM fuel_loads),
k AS (SELECT *, coalesce(lower(nm), chr(0)) AS key FROM n),
sp AS (SELECT key, nm, count(*) AS c FROM k GROUP BY 1, 2),
shown AS (SELECT key, nm FROM (SELECT *, row_number() OVER (PARTITION BY key ORDER BY c DESC, nm) AS rn FROM sp)
          WHERE rn = 1)
SELECT coalesce(s.nm, 'SIN ESTACION') AS estacion, count(*) AS cargas, sum(litros) AS litros,
       sum(litros * precio_por_litro) AS costo, sum(litros * precio_por_litro) / sum(litros) AS precio_medio,
       count(DISTINCT vehiculo_id) AS vehiculos
FROM k JOIN shown s USING (key) GROUP BY s.nm
"""

LATEST_FUEL_LOADS_SQL = """
SELECT vehiculo_id, CAST(posicion AS INTEGER) AS posicion, _id, fecha, litros, odometro_km FROM (
  SELECT *, row_number() OVER (PARTITION BY vehiculo_id ORDER BY fecha DESC, folio_carga) AS posicion
  FROM fuel_loads) WHERE posicion <= 100
"""

DISTINCT_PLACES_SQL = """
WITH v AS (
  SELECT DISTINCT 'ESTACION' AS lista, trim(estacion) AS valor FROM fuel_loads
  UNION
  SELECT DISTINCT 'MUNICIPIO', trim(d.municipio) FROM (SELECT unnest(direcciones) AS d FROM consignees))
SELECT lista, valor, CAST(row_number() OVER (PARTITION BY lista ORDER BY valor) AS INTEGER) AS orden
FROM v WHERE valor IS NOT NULL AND valor <> ''
"""

ROUTES_SERVING_CONSIGNEE_SQL = """
WITH s AS (SELECT r._id AS ruta_id, r.codigo_ruta, unnest(r.paradas) AS p FROM routes r)
SELECT p.cliente_id, ruta_id, codigo_ruta, CAST(count(*) AS INTEGER) AS paradas,
       CAST(min(p.orden) AS INTEGER) AS primera_orden
FROM s WHERE p.cliente_id IN (SELECT _id FROM consignees) GROUP BY 1, 2, 3
"""

DELIVERY_SEARCH_PAGE_SQL = """
WITH f AS (SELECT * FROM deliveries WHERE coalesce(activo, true))
SELECT CAST(row_number() OVER (ORDER BY fecha DESC, orden_parada, _id) AS BIGINT) AS posicion,
       _id, folio_entrega, fecha, orden_parada, estatus, (SELECT count(*) FROM f) AS total
FROM f ORDER BY fecha DESC, orden_parada, _id LIMIT 50
"""

STATUS_COUNTS_SQL = """
WITH cat AS (SELECT * FROM (VALUES
  ('deliveries.estatus', 'PROGRAMADA'), ('deliveries.estatus', 'EN_RUTA'), ('deliveries.estatus', 'ENTREGADA'),
  ('deliveries.estatus', 'NO_ENTREGADA'), ('deliveries.estatus', 'CANCELADA'),
  ('trips.estatus', 'PROGRAMADO'), ('trips.estatus', 'EN_CURSO'), ('trips.estatus', 'FINALIZADO'),
  ('trips.estatus', 'CANCELADO'),
  ('incidents.tipo', 'TRAFICO'), ('incidents.tipo', 'ACCIDENTE'), ('incidents.tipo', 'PROTESTA'),
  ('incidents.tipo', 'CLIMA'), ('incidents.tipo', 'FALLA_VEHICULO'), ('incidents.tipo', 'CLIENTE_AUSENTE'),
  ('incidents.tipo', 'OTRO'),
  ('incidents.severidad', 'BAJA'), ('incidents.severidad', 'MEDIA'), ('incidents.severidad', 'ALTA'),
  ('maintenance_orders.estatus', 'PROGRAMADO'), ('maintenance_orders.estatus', 'REALIZADO'),
  ('maintenance_orders.estatus', 'VENCIDO'),
  ('vehicles.estado_operativo', 'DISPONIBLE'), ('vehicles.estado_operativo', 'EN_RUTA'),
  ('vehicles.estado_operativo', 'EN_MANTENIMIENTO'), ('vehicles.estado_operativo', 'BAJA'),
  ('drivers.estado', 'ACTIVO'), ('drivers.estado', 'INACTIVO')) v(campo, valor)),
vals AS (
  SELECT 'deliveries.estatus' AS campo, upper(trim(estatus)) AS valor, NULL::BOOLEAN AS ab FROM deliveries
  UNION ALL SELECT 'trips.estatus', upper(trim(estatus)), NULL FROM trips
  UNION ALL SELECT 'incidents.tipo', upper(trim(tipo)), fecha_hora_fin IS NULL FROM incidents
  UNION ALL SELECT 'incidents.severidad', upper(trim(severidad)), fecha_hora_fin IS NULL FROM incidents
  UNION ALL SELECT 'maintenance_orders.estatus', upper(trim(estatus)), NULL FROM maintenance_orders
  UNION ALL SELECT 'vehicles.estado_operativo', upper(trim(estado_operativo)), NULL FROM vehicles
  UNION ALL SELECT 'drivers.estado', upper(trim(estado)), NULL FROM drivers),
c AS (SELECT cat.campo, cat.valor, count(v.valor) AS n, count(*) FILTER (WHERE v.ab) AS ab
      FROM cat LEFT JOIN vals v ON v.campo = cat.campo AND v.valor = cat.valor GROUP BY 1, 2)
SELECT campo, valor, n, row_number() OVER (PARTITION BY campo ORDER BY n DESC, valor) = 1 AS dominante,
       CASE WHEN campo LIKE 'incidents.%' THEN ab END AS abiertos
FROM c
"""

_VEHICLE_CTE = """
tr AS (SELECT vehiculo_id, sum(odometro_final_km - odometro_inicial_km) AS km FROM trips
       WHERE estatus = 'FINALIZADO' AND odometro_final_km > odometro_inicial_km GROUP BY 1),
fl AS (SELECT vehiculo_id, sum(litros) AS l, sum(litros * precio_por_litro) AS c FROM fuel_loads GROUP BY 1),
mt AS (SELECT vehiculo_id, sum(costo) AS c FROM maintenance_orders WHERE estatus = 'REALIZADO' GROUP BY 1),
vm AS (SELECT v._id, v.codigo_vehiculo, v.rendimiento_nominal_km_l, fl.l AS litros, tr.km AS km_recorridos, fl.c AS costo_combustible,
              mt.c AS costo_mantenimiento, coalesce(fl.c, 0) + coalesce(mt.c, 0) AS costo_total_operacion,
              CASE WHEN fl.l = 0 THEN NULL ELSE tr.km / fl.l END AS rendimiento_real_km_l
       FROM vehicles v LEFT JOIN tr ON tr.vehiculo_id = v._id LEFT JOIN fl ON fl.vehiculo_id = v._id
       LEFT JOIN mt ON mt.vehiculo_id = v._id),
vp AS (SELECT vehiculo_id, count(*) AS n, avg(retraso_min) AS m,
              100.0 * avg(CASE WHEN retraso_min > 15 THEN 1.0 ELSE 0.0 END) AS pct FROM ok GROUP BY 1),
vt AS (SELECT vm.*, coalesce(vp.n, 0) AS entregas, vp.m AS retraso_medio, vp.pct AS pct_retrasadas,
              CASE WHEN coalesce(vp.n, 0) = 0 THEN NULL ELSE vm.costo_total_operacion / vp.n END AS costo_por_entrega
       FROM vm LEFT JOIN vp ON vp.vehiculo_id = vm._id)"""

VEHICLE_PERFORMANCE_RANKING_SQL = f"""
WITH {CLEAN_CTE}, {_VEHICLE_CTE}
SELECT CAST(row_number() OVER (ORDER BY costo_total_operacion DESC NULLS LAST, codigo_vehiculo NULLS LAST, _id)
            AS INTEGER) AS rango,
       _id, codigo_vehiculo, entregas, retraso_medio, pct_retrasadas, costo_total_operacion, costo_por_entrega,
       rendimiento_real_km_l, litros, km_recorridos
FROM vt ORDER BY rango LIMIT 20
"""

VEHICLE_COST_TOP_SQL = f"""
WITH {CLEAN_CTE}, {_VEHICLE_CTE},
d AS (SELECT *, CASE WHEN rendimiento_nominal_km_l = 0 THEN NULL
                     ELSE 100.0 * (rendimiento_real_km_l - rendimiento_nominal_km_l) / rendimiento_nominal_km_l END
                  AS desviacion_pct FROM vm),
w AS (SELECT _id FROM d WHERE desviacion_pct IS NOT NULL ORDER BY desviacion_pct, codigo_vehiculo, _id LIMIT 1),
t AS (SELECT *, row_number() OVER (ORDER BY costo_total_operacion DESC NULLS LAST, codigo_vehiculo NULLS LAST, _id)
                  AS rango FROM d)
SELECT CAST(rango AS INTEGER) AS rango, _id, codigo_vehiculo, coalesce(costo_combustible, 0.0) AS costo_combustible,
       coalesce(costo_mantenimiento, 0.0) AS costo_mantenimiento, costo_total_operacion, desviacion_pct,
       _id IN (SELECT _id FROM w) AS peor_rendimiento
FROM t WHERE rango <= 10
"""

INEFFICIENT_UNITS_SQL = f"""
WITH {CLEAN_CTE}, {_VEHICLE_CTE},
mm AS (SELECT avg(costo_total_operacion) AS cm, avg(entregas) AS em FROM vt),
s AS (SELECT vt.* FROM vt, mm WHERE costo_total_operacion > cm AND entregas < em)
SELECT _id, codigo_vehiculo, costo_total_operacion, entregas, costo_por_entrega,
       coalesce(retraso_medio > 15, false) AS problema_retraso,
       coalesce(rendimiento_real_km_l < rendimiento_nominal_km_l, false) AS problema_rendimiento,
       (row_number() OVER (ORDER BY costo_por_entrega DESC NULLS LAST, codigo_vehiculo NULLS LAST, _id) = 1)
         AND costo_por_entrega IS NOT NULL AS peor
FROM s
"""

OPERATOR_PERFORMANCE_RANKING_SQL = f"""
WITH {CLEAN_CTE},
p AS (SELECT operador_id, count(*) AS n, sum(CASE WHEN retraso_min <= 15 THEN 1 ELSE 0 END) AS a,
             avg(retraso_min) AS m FROM ok GROUP BY 1),
c AS (SELECT d._id, d.codigo_operador, coalesce(p.n, 0) AS entregas_medibles, 100.0 * p.a / p.n AS pct,
             p.m AS retraso_medio_min
      FROM drivers d LEFT JOIN p ON p.operador_id = d._id),
mp AS (SELECT avg(pct) AS media FROM c WHERE entregas_medibles >= 50)
SELECT CAST(row_number() OVER (ORDER BY entregas_medibles DESC, codigo_operador NULLS LAST, _id) AS INTEGER) AS rango,
       _id, codigo_operador, entregas_medibles, pct AS porcentaje_entregas_a_tiempo, retraso_medio_min,
       media AS media_plantilla, pct - media AS diferencia
FROM c, mp ORDER BY rango LIMIT 30
"""

TREND_VERDICT_SQL = f"""
WITH {CLEAN_CTE},
p AS (SELECT CAST(date_trunc('week', {utc_date_sql('fecha')}) AS DATE) AS periodo, count(*) AS entregas,
             avg(retraso_min) AS retraso_medio FROM ok GROUP BY 1),
n AS (SELECT *, row_number() OVER (ORDER BY periodo) AS i, count(*) OVER () AS m FROM p),
t AS (SELECT *, greatest(m // 3, 1) AS t FROM n),
a AS (SELECT max(m) AS periodos, avg(retraso_medio) FILTER (WHERE i <= t) AS ri,
             avg(retraso_medio) FILTER (WHERE i > m - t) AS rf, avg(entregas) FILTER (WHERE i <= t) AS e0,
             avg(entregas) FILTER (WHERE i > m - t) AS e1,
             arg_min(periodo, (-retraso_medio, periodo)) AS peor FROM t)
SELECT CAST(periodos AS INTEGER) AS periodos, ri AS retraso_inicio, rf AS retraso_fin, rf - ri AS cambio,
       CASE WHEN periodos < 3 THEN 'INSUFICIENTE' WHEN abs(rf - ri) <= 0.5 THEN 'ESTABLE'
            WHEN rf - ri < -0.5 THEN 'MEJORA' ELSE 'EMPEORA' END AS veredicto,
       100.0 * (e1 / e0 - 1) AS volumen_cambio_pct, peor AS peor_periodo
FROM a
"""

DELAY_HISTOGRAM_SQL = f"""
WITH {CLEAN_CTE},
s AS (SELECT min(retraso_min) AS mn, max(retraso_min) AS mx, (max(retraso_min) - min(retraso_min)) / 60 AS w,
             avg(retraso_min) AS media, quantile_cont(retraso_min, 0.5) AS mediana, skewness(retraso_min) AS asim,
             100.0 * avg(CASE WHEN retraso_min > 15 THEN 1.0 ELSE 0.0 END) AS pct FROM ok),
b AS (SELECT CASE WHEN w = 0 THEN 0 ELSE least(CAST(floor((retraso_min - mn) / w) AS INTEGER), 59) END AS bin
      FROM ok, s),
g AS (SELECT range AS bin FROM range(60))
SELECT CAST(g.bin AS INTEGER) AS bin, mn + g.bin * w AS desde, mn + g.bin * w + w AS hasta,
       (SELECT count(*) FROM b WHERE b.bin = g.bin) AS n, media, mediana, asim AS asimetria, pct AS pct_sobre_umbral
FROM g, s
"""

ROUTE_BOX_STATS_SQL = f"""
WITH {CLEAN_CTE},
q AS (SELECT ruta_id, count(retraso_min) AS n, quantile_cont(retraso_min, 0.25) AS q1,
             quantile_cont(retraso_min, 0.5) AS mediana, quantile_cont(retraso_min, 0.75) AS q3
      FROM ok WHERE ruta_id IS NOT NULL GROUP BY 1),
r AS (SELECT q.*, ro.codigo_ruta, row_number() OVER (ORDER BY mediana DESC NULLS LAST, ro.codigo_ruta NULLS LAST,
                                                     q.ruta_id) AS rango
      FROM q LEFT JOIN routes ro ON ro._id = q.ruta_id),
t AS (SELECT * FROM r WHERE rango <= 10),
w AS (SELECT t.ruta_id,
             min(ok.retraso_min) FILTER (WHERE ok.retraso_min >= t.q1 - 1.5 * (t.q3 - t.q1)
                                          AND ok.retraso_min <= t.q3 + 1.5 * (t.q3 - t.q1)) AS bi,
             max(ok.retraso_min) FILTER (WHERE ok.retraso_min >= t.q1 - 1.5 * (t.q3 - t.q1)
                                          AND ok.retraso_min <= t.q3 + 1.5 * (t.q3 - t.q1)) AS bs,
             count(*) FILTER (WHERE NOT (ok.retraso_min >= t.q1 - 1.5 * (t.q3 - t.q1)
                                         AND ok.retraso_min <= t.q3 + 1.5 * (t.q3 - t.q1))) AS at
      FROM t JOIN ok ON ok.ruta_id = t.ruta_id GROUP BY 1),
g AS (SELECT quantile_cont(retraso_min, 0.5) AS mg FROM ok)
SELECT CAST(t.rango AS INTEGER) AS rango, t.ruta_id, t.codigo_ruta, t.n, t.q1, t.mediana, t.q3,
       w.bi AS bigote_inferior, w.bs AS bigote_superior, coalesce(w.at, 0) AS atipicos, g.mg AS mediana_global,
       t.mediana - g.mg AS diferencia
FROM t LEFT JOIN w ON w.ruta_id = t.ruta_id, g
"""

DAYPART_DELAY_DISTRIBUTION_SQL = f"""
WITH {CLEAN_CTE}, {_CELLS},
g AS (SELECT 'FRANJA' AS dimension, franja_horaria AS valor, count(*) AS n, avg(retraso_min) AS media,
             quantile_cont(retraso_min, 0.5) AS mediana FROM cells GROUP BY 2
      UNION ALL
      SELECT 'DIA', CAST(dia_semana AS VARCHAR), count(*), avg(retraso_min), quantile_cont(retraso_min, 0.5)
      FROM cells GROUP BY 2)
SELECT dimension, valor, n, media, mediana,
       row_number() OVER (PARTITION BY dimension ORDER BY media DESC, valor) = 1 AS peor,
       row_number() OVER (PARTITION BY dimension ORDER BY media, valor) = 1 AS mejor
FROM g
"""

MAINTENANCE_COST_TOP_SQL = """
WITH d AS (SELECT _id, vehiculo_id, costo,
                  CASE WHEN fecha_realizada IS NULL THEN NULL
                       ELSE greatest(floor((epoch_us(fecha_realizada) - epoch_us(fecha_programada)) / 86400000000.0), 0)
                  END AS dias FROM maintenance_orders WHERE estatus = 'REALIZADO'),
a AS (SELECT vehiculo_id, count(*) AS servicios, sum(costo) AS costo, CAST(sum(dias) AS BIGINT) AS dias_fuera
      FROM d GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY costo DESC NULLS LAST, vehiculo_id NULLS LAST) AS rango FROM a)
SELECT CAST(rango AS INTEGER) AS rango, r.vehiculo_id, v.codigo_vehiculo, v.placa, servicios, costo, dias_fuera
FROM r JOIN vehicles v ON v._id = r.vehiculo_id WHERE rango <= 10
"""

ZONE_ROUTE_SUMMARY_SQL = f"""
WITH {CLEAN_CTE},
ipt AS (SELECT viaje_id, count(*) AS c FROM incidents WHERE viaje_id IS NOT NULL GROUP BY 1),
p AS (SELECT ok.ruta_id, count(*) AS n, avg(retraso_min) AS m, avg(coalesce(ipt.c, 0)) AS ipv
      FROM ok LEFT JOIN ipt ON ipt.viaje_id = ok.viaje_id GROUP BY 1)
SELECT r.zona, count(*) AS rutas, avg(p.m) AS retraso_medio, avg(p.ipv) AS incidentes_por_viaje,
       CAST(sum(coalesce(p.n, 0)) AS BIGINT) AS entregas
FROM routes r LEFT JOIN p ON p.ruta_id = r._id GROUP BY r.zona
"""

DAYS_SINCE_SERVICE_SQL = """
WITH k AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY viaje_id, cliente_id, orden_parada
                                                        ORDER BY folio_entrega, _id) AS rn FROM deliveries) WHERE rn = 1),
a AS (SELECT k._id, k.vehiculo_id, k.fecha, k.folio_entrega, max(m.fecha_realizada) AS ult
      FROM k LEFT JOIN maintenance_orders m ON m.vehiculo_id = k.vehiculo_id AND m.estatus = 'REALIZADO'
        AND m.fecha_realizada <= k.fecha GROUP BY 1, 2, 3, 4),
d AS (SELECT *, CAST(floor((epoch_us(fecha) - epoch_us(ult)) / 86400000000.0) AS INTEGER) AS dias FROM a
      WHERE ult IS NOT NULL),
l AS (SELECT vehiculo_id, arg_max(dias, (fecha, folio_entrega)) AS dias FROM d GROUP BY 1),
j AS (SELECT l.*, v.codigo_vehiculo FROM l JOIN vehicles v ON v._id = l.vehiculo_id)
SELECT CAST(row_number() OVER (ORDER BY dias DESC, codigo_vehiculo NULLS LAST, vehiculo_id) AS INTEGER) AS rango,
       vehiculo_id, codigo_vehiculo, dias, dias >= 30 AS vencido
FROM j ORDER BY rango LIMIT 12
"""

FREE_TEXT_KEYWORDS_SQL = f"""
WITH {CLEAN_CTE},
x AS (SELECT 'ENTREGA' AS fuente, observaciones AS texto, NULL AS tipo,
             CASE WHEN calidad_dato = 'OK' THEN CAST(retraso_min > 15 AS INTEGER) END AS tarde FROM labelled
      UNION ALL SELECT 'INCIDENTE', descripcion, NULLIF(upper(trim(tipo)), ''), NULL FROM incidents),
t AS (SELECT row_number() OVER () AS n, *, regexp_extract_all(nfc_normalize(lower(texto)), '\\p{{L}}[\\p{{L}}\\p{{M}}]*') AS w
      FROM x WHERE texto IS NOT NULL),
o AS (SELECT n, fuente, tipo, tarde, palabra, count(*) AS c
      FROM (SELECT n, fuente, tipo, tarde, unnest(w) AS palabra FROM t) GROUP BY ALL),
c AS (SELECT fuente, palabra, tipo, count(*) AS textos FROM o WHERE tipo IS NOT NULL GROUP BY 1, 2, 3),
k AS (SELECT *, row_number() OVER (PARTITION BY fuente, palabra ORDER BY textos DESC, tipo) AS r FROM c),
s AS (SELECT fuente, count(*) AS total FROM t GROUP BY 1)
SELECT o.fuente, o.palabra, count(*) AS textos, CAST(sum(c) AS BIGINT) AS apariciones,
       100.0 * count(*) / any_value(total) AS pct_textos, 100.0 * avg(tarde) AS pct_retrasadas, any_value(k.tipo) AS tipo_principal
FROM o JOIN s ON s.fuente = o.fuente LEFT JOIN k ON k.fuente = o.fuente AND k.palabra = o.palabra AND k.r = 1
GROUP BY 1, 2
"""
