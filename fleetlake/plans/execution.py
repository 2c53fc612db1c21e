"""Jobs on how trips were carried out, with their reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlake.operators import cleaning, execution
from fleetlake.plans.common import CLEAN_CTE, open_tables, utc_date_sql


def vehicle_route_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which vehicle served which route from when to when."""
    t = open_tables(spark, base_dir)
    return execution.route_periods(t.trips, t.routes)


def trip_plan_adherence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every trip's visits against the stops of its route."""
    t = open_tables(spark, base_dir)
    return execution.plan_adherence(t.trips, t.routes, cleaning.ok_deliveries(t.deliveries))


def stop_eta_propagation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stop's arrival estimated from the delay of the last stop reached, next to the planned estimate."""
    return execution.propagated_etas(cleaning.labelled_deliveries(open_tables(spark, base_dir).deliveries))


VEHICLE_ROUTE_PERIODS_SQL = f"""
WITH t AS (SELECT *, {utc_date_sql('fecha')} AS dia FROM trips
           WHERE estatus IS DISTINCT FROM 'CANCELADO' AND vehiculo_id IS NOT NULL),
s AS (SELECT *, row_number() OVER w = 1 OR ruta_id IS DISTINCT FROM lag(ruta_id) OVER w AS nuevo
      FROM t WINDOW w AS (PARTITION BY vehiculo_id ORDER BY fecha, hora_salida_programada, _id)),
p AS (SELECT *, sum(nuevo::INT) OVER (PARTITION BY vehiculo_id ORDER BY fecha, hora_salida_programada, _id
                                      ROWS UNBOUNDED PRECEDING) AS periodo FROM s),
g AS (SELECT vehiculo_id, periodo, any_value(ruta_id) AS ruta_id, min(dia) AS desde, max(dia) AS hasta,
             count(*) AS viajes, count(DISTINCT dia) AS dias FROM p GROUP BY 1, 2)
SELECT g.vehiculo_id, CAST(g.periodo AS INTEGER) AS periodo, g.ruta_id, desde, hasta, viajes, dias,
       coalesce(r.vehiculo_asignado_id = g.vehiculo_id, false) AS es_titular,
       g.periodo = max(g.periodo) OVER (PARTITION BY g.vehiculo_id) AS vigente
FROM g LEFT JOIN routes r ON r._id = g.ruta_id
"""

TRIP_PLAN_ADHERENCE_SQL = f"""
WITH {CLEAN_CTE},
e AS (SELECT t._id AS viaje, unnest(r.paradas) AS p FROM trips t JOIN routes r ON r._id = t.ruta_id),
pl AS (SELECT viaje, count(*) AS n, count(*) FILTER (WHERE NOT EXISTS (
         SELECT 1 FROM ok WHERE ok.viaje_id = e.viaje AND ok.orden_parada = e.p.orden AND ok.cliente_id = e.p.cliente_id))
         AS omitidas FROM e GROUP BY 1),
v AS (SELECT viaje_id, count(*) AS n,
             count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.viaje = ok.viaje_id
               AND e.p.orden = ok.orden_parada AND e.p.cliente_id = ok.cliente_id)) AS fuera,
             count(*) FILTER (WHERE EXISTS (SELECT 1 FROM ok o WHERE o.viaje_id = ok.viaje_id
               AND o.orden_parada < ok.orden_parada AND ok.hora_real_llegada < o.hora_real_llegada)) AS desorden
      FROM ok GROUP BY 1),
u AS (SELECT * FROM (SELECT viaje_id, orden_parada, retraso_min, row_number() OVER (PARTITION BY viaje_id
        ORDER BY hora_real_llegada DESC, orden_parada DESC NULLS LAST, _id) AS i FROM ok) WHERE i = 1)
SELECT t._id, CAST(coalesce(pl.n, 0) AS INTEGER) AS paradas_plan, coalesce(v.n, 0) AS visitas,
       coalesce(pl.omitidas, 0) AS omitidas, coalesce(v.fuera, 0) AS fuera_de_plan,
       coalesce(v.desorden, 0) AS fuera_de_orden, u.orden_parada AS ultima_parada, u.retraso_min AS retraso_ultima_min,
       coalesce(v.n, 0) > 0 AND coalesce(pl.omitidas, 0) + v.fuera + v.desorden = 0 AS cumplido
FROM trips t LEFT JOIN pl ON pl.viaje = t._id LEFT JOIN v ON v.viaje_id = t._id LEFT JOIN u ON u.viaje_id = t._id
"""

STOP_ETA_PROPAGATION_SQL = f"""
WITH {CLEAN_CTE},
b AS (SELECT * FROM (
        SELECT l._id, o._id AS base, o.retraso_min AS r, row_number() OVER (PARTITION BY l._id
          ORDER BY o.orden_parada DESC, o.hora_real_llegada DESC, o._id) AS i
        FROM labelled l JOIN ok o ON o.viaje_id = l.viaje_id AND o.orden_parada < l.orden_parada) WHERE i = 1),
e AS (SELECT l.*, b.base, coalesce(b.r, 0.0) AS r,
             hora_estimada_llegada + to_microseconds(CAST(round(coalesce(b.r, 0.0) * 10) AS BIGINT) * 6000000) AS eta
      FROM labelled l LEFT JOIN b USING (_id) WHERE calidad_dato <> 'NULO_LEGITIMO')
SELECT _id, viaje_id, orden_parada, base AS entrega_base_id, r AS retraso_arrastrado_min, eta AS eta_propagada,
       (epoch_us(hora_real_llegada) - epoch_us(hora_estimada_llegada)) / 60000000.0 AS error_plan_min,
       (epoch_us(hora_real_llegada) - epoch_us(eta)) / 60000000.0 AS error_propagado_min
FROM e
"""
