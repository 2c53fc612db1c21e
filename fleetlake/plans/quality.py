"""Data-quality jobs: domains, references, profiles, business-rule violations and reconciliations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake import config
from fleetlake.operators import cleaning, quality
from fleetlake.plans.common import DELAY_SQL, open_tables
from fleetlake.sources.schemas import REQUIRED_COLUMNS, SCHEMAS
from fleetlake.sources.published import area_of
from fleetlake.sources.sinks import run_folder, write_parquet


def catalog_domain_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per catalogue column: rows outside the catalogue and up to five offending values."""
    return quality.catalog_domain_check(open_tables(spark, base_dir))


def referential_integrity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orphan references over the nine foreign keys (null references ignored)."""
    return quality.referential_integrity(open_tables(spark, base_dir))


def null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Null count and share of every column of the five operational tables."""
    t = open_tables(spark, base_dir)
    return quality.union_all([quality.null_profile(t[name], name) for name in
                              ("deliveries", "trips", "incidents", "fuel_loads", "maintenance_orders")])


def delay_target_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, population std, extremes and late count of the delay over all measurable rows."""
    return quality.delay_target_stats(quality.raw_delays(open_tables(spark, base_dir).deliveries))


def rank_quartile_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """IQR preview with rank-index quartiles of the delay."""
    return quality.rank_quartile_preview(quality.raw_delays(open_tables(spark, base_dir).deliveries))


def time_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per table: business time range, rows and provenance coverage."""
    return quality.time_coverage(open_tables(spark, base_dir))


def business_key_uniqueness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Business codes and folios held by more than one row."""
    return quality.business_key_uniqueness(open_tables(spark, base_dir))


def schema_rule_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Breaches of the declared rules of all tables: required columns, catalogues and lists that must not be empty."""
    return quality.schema_rule_violations(open_tables(spark, base_dir))


def route_stop_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Routes whose stop list breaks a stop rule."""
    t = open_tables(spark, base_dir)
    return quality.route_stop_violations(t.routes, t.consignees)


def route_vehicle_pairing_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Route-vehicle pairing both ways and consignee coverage by routes."""
    t = open_tables(spark, base_dir)
    return quality.route_vehicle_pairing(t.routes, t.vehicles, t.consignees)


def principal_address_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Consignees without exactly one principal address, with the address to use."""
    return quality.principal_address_check(open_tables(spark, base_dir).consignees)


def status_transition_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Disallowed steps in delivery status histories."""
    return quality.status_transition_violations(open_tables(spark, base_dir).deliveries)


def odometer_sequence_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fuel loads whose odometer does not increase against the previous or next load."""
    return quality.odometer_sequence_violations(open_tables(spark, base_dir).fuel_loads)


def fuel_load_rule_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fuel loads over capacity, with the wrong fuel type or tied to another vehicle's trip."""
    t = open_tables(spark, base_dir)
    return quality.fuel_load_rule_violations(t.fuel_loads, t.vehicles, t.trips)


def resource_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Double-booked vehicles, drivers, routes and maintenance slots."""
    t = open_tables(spark, base_dir)
    return quality.resource_conflicts(t.trips, t.maintenance_orders)


def trip_eligibility_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips dispatched with an inactive route, unavailable vehicle or ineligible driver."""
    t = open_tables(spark, base_dir)
    return quality.trip_eligibility_violations(t.trips, t.routes, t.vehicles, t.drivers)


def trip_closing_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips with impossible closing odometers or times."""
    t = open_tables(spark, base_dir)
    return quality.trip_closing_violations(t.trips, t.vehicles)


def cause_and_reference_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Causes on on-time deliveries and inactive catalogue entities still referenced by live work."""
    t = open_tables(spark, base_dir)
    return quality.cause_and_reference_violations(cleaning.dedupe_deliveries(t.deliveries), t.routes,
                                                  t.consignees, t.vehicles, t.drivers, t.trips)


def fleet_reconciliation(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Recompute odometer, maintenance dates, state and distance per vehicle; merge into the vehicle table.

    The merged catalogue (other columns untouched, modification time bumped
    on changed rows) is published in place of the last one.
    """
    t = open_tables(spark, base_dir)
    rec = quality.fleet_reconciliation(t.vehicles, t.trips, t.maintenance_orders)
    area = area_of(spark, "fleet_reconciliation", base_dir, output_dir)
    version = area.new_version()
    write_parquet(quality.merge_by_key(t.vehicles, rec), area.path(version, "vehicles"))
    area.publish(version)
    return area.read("vehicles", version).select(*rec.columns)


def counter_reconciliation(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Delivered counts per consignee and driver, merged into both catalogues, with a summary."""
    t = open_tables(spark, base_dir)
    kept = cleaning.dedupe_deliveries(t.deliveries)
    counts = quality.union_all([quality.delivered_counts(kept, t.consignees, "cliente_id", "CLIENTE"),
                                quality.delivered_counts(kept, t.drivers, "operador_id", "OPERADOR")])
    out = output_dir or run_folder(spark, "counter_reconciliation")
    write_parquet(counts, f"{out}/contadores")
    written = spark.read.parquet(f"{out}/contadores")
    for kind, name, table in (("CLIENTE", "consignees", t.consignees), ("OPERADOR", "drivers", t.drivers)):
        c = written.where(F.col("entidad") == kind).select("_id", F.col("entregadas").alias("entregas_realizadas"))
        write_parquet(table.join(c, "_id", "left"), f"{out}/{name}")
    write_parquet(quality.counter_summary(written), f"{out}/resumen")
    return written


DELAY_TARGET_STATS_SQL = f"""
WITH d AS (SELECT {DELAY_SQL} AS r FROM deliveries
           WHERE hora_real_llegada IS NOT NULL AND hora_estimada_llegada IS NOT NULL)
SELECT count(*) AS n, avg(r) AS media, stddev_pop(r) AS desviacion, min(r) AS minimo, max(r) AS maximo,
       count(*) FILTER (WHERE r > 15) AS retrasadas FROM d
"""

RANK_QUARTILE_PREVIEW_SQL = f"""
WITH d AS (SELECT {DELAY_SQL} AS r FROM deliveries
           WHERE hora_real_llegada IS NOT NULL AND hora_estimada_llegada IS NOT NULL),
s AS (SELECT r, row_number() OVER (ORDER BY r) - 1 AS pos FROM d),
n AS (SELECT count(*) AS n FROM d),
q AS (SELECT (SELECT r FROM s, n WHERE pos = n.n // 4) AS q1, (SELECT r FROM s, n WHERE pos = (3 * n.n) // 4) AS q3),
b AS (SELECT q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS li, q3 + 1.5 * (q3 - q1) AS ls FROM q)
SELECT (SELECT n FROM n) AS n, q1, q3, iqr, li AS limite_inferior, ls AS limite_superior,
       (SELECT count(*) FROM d WHERE r < li OR r > ls) AS fuera FROM b
"""

REFERENTIAL_INTEGRITY_SQL = " UNION ALL ".join(
    f"SELECT '{c}.{col}->{p}' AS relacion, count(*) AS n_huerfanos, count(DISTINCT {col}) AS n_valores "
    f"FROM {c} WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT _id FROM {p})"
    for c, col, p in quality.FOREIGN_KEYS)

TIME_COVERAGE_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS tabla, min({ts}) AS desde, max({ts}) AS hasta, count(*) AS n_filas, "
    f"count(origen_dato) AS con_origen, count(*) FILTER (WHERE origen_dato = 'SIMULADO') AS simulados FROM {name}"
    for name, ts in quality.COVERAGE)

BUSINESS_KEY_UNIQUENESS_SQL = " UNION ALL ".join(
    f"SELECT '{table}.{col}' AS clave, {col} AS valor, count(*) AS n FROM {table} "
    f"WHERE {col} IS NOT NULL GROUP BY {col} HAVING count(*) > 1"
    for table, col in quality.BUSINESS_KEYS)

ODOMETER_SEQUENCE_VIOLATIONS_SQL = """
WITH w AS (SELECT _id, vehiculo_id, odometro_km,
                  lag(odometro_km) OVER (PARTITION BY vehiculo_id ORDER BY fecha, _id) AS prev,
                  lead(odometro_km) OVER (PARTITION BY vehiculo_id ORDER BY fecha, _id) AS nxt,
                  lag(_id) OVER (PARTITION BY vehiculo_id ORDER BY fecha, _id) AS prev_id,
                  lead(_id) OVER (PARTITION BY vehiculo_id ORDER BY fecha, _id) AS next_id
           FROM fuel_loads WHERE vehiculo_id IS NOT NULL)
SELECT _id, vehiculo_id, 'ANTERIOR' AS regla, odometro_km, prev AS odometro_vecino FROM w
WHERE prev_id IS NOT NULL AND odometro_km <= prev
UNION ALL
SELECT _id, vehiculo_id, 'SIGUIENTE', odometro_km, nxt FROM w WHERE next_id IS NOT NULL AND odometro_km >= nxt
"""

PRINCIPAL_ADDRESS_CHECK_SQL = """
WITH c AS (SELECT _id, coalesce(direcciones, []) AS d FROM consignees),
p AS (SELECT _id, d, list_filter(d, lambda x: coalesce(x.principal, false)) AS pr FROM c)
SELECT _id, CAST(len(d) AS INTEGER) AS n_direcciones, CAST(len(pr) AS INTEGER) AS n_principales,
       coalesce(pr[1].alias, CASE WHEN len(d) = 1 THEN d[1].alias END) AS alias_efectivo
FROM p WHERE len(pr) <> 1
"""

RESOURCE_CONFLICTS_SQL = """
SELECT 'VEHICULO_VIAJES' AS tipo, vehiculo_id AS recurso, count(*) AS n, list_sort(list(_id)) AS ids FROM trips
WHERE estatus IN ('PROGRAMADO', 'EN_CURSO') AND vehiculo_id IS NOT NULL GROUP BY 2 HAVING count(*) >= 2
UNION ALL
SELECT 'OPERADOR_VIAJES', operador_id, count(*), list_sort(list(_id)) FROM trips
WHERE estatus IN ('PROGRAMADO', 'EN_CURSO') AND operador_id IS NOT NULL GROUP BY 2 HAVING count(*) >= 2
UNION ALL
SELECT 'RUTA_DIA', ruta_id || '|' || strftime(timezone('UTC', fecha), '%Y-%m-%d'), count(*), list_sort(list(_id))
FROM trips WHERE coalesce(estatus <> 'CANCELADO', true) AND ruta_id IS NOT NULL GROUP BY 2 HAVING count(*) >= 2
UNION ALL
SELECT 'VEHICULO_MANTENIMIENTO', vehiculo_id, count(*), list_sort(list(_id)) FROM maintenance_orders
WHERE estatus IN ('PROGRAMADO', 'VENCIDO') AND vehiculo_id IS NOT NULL GROUP BY 2 HAVING count(*) >= 2
"""

TRIP_CLOSING_VIOLATIONS_SQL = """
SELECT t._id, 'ODOMETRO' AS regla FROM trips t WHERE odometro_final_km <= odometro_inicial_km
UNION ALL SELECT t._id, 'REGRESO' FROM trips t WHERE hora_regreso_real <= hora_salida_real
UNION ALL SELECT t._id, 'ODOMETRO_VEHICULO' FROM trips t JOIN vehicles v ON v._id = t.vehiculo_id
  WHERE t.odometro_inicial_km < v.odometro_actual_km
UNION ALL SELECT t._id, 'FINALIZADO_INCOMPLETO' FROM trips t WHERE estatus = 'FINALIZADO'
  AND (hora_salida_real IS NULL OR hora_regreso_real IS NULL OR odometro_inicial_km IS NULL OR odometro_final_km IS NULL)
"""

COUNTER_RECONCILIATION_SQL = """
WITH k AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY viaje_id, cliente_id, orden_parada
                                                        ORDER BY folio_entrega, _id) AS rn FROM deliveries) WHERE rn = 1),
d AS (SELECT * FROM k WHERE upper(trim(estatus)) = 'ENTREGADA')
SELECT 'CLIENTE' AS entidad, c._id, (SELECT count(*) FROM d WHERE d.cliente_id = c._id) AS entregadas FROM consignees c
UNION ALL
SELECT 'OPERADOR', o._id, (SELECT count(*) FROM d WHERE d.operador_id = o._id) FROM drivers o
"""

CATALOG_DOMAIN_CHECK_SQL = " UNION ALL ".join(
    f"SELECT '{label}' AS columna, "
    f"(SELECT count(*) FROM {table} WHERE {col} IS NOT NULL AND trim({col}) NOT IN ({', '.join(repr(v) for v in allowed)})) AS n_fuera, "
    f"coalesce((SELECT list(v ORDER BY v) FROM (SELECT DISTINCT trim({col}) AS v FROM {table} WHERE {col} IS NOT NULL "
    f"AND trim({col}) NOT IN ({', '.join(repr(v) for v in allowed)}) ORDER BY v LIMIT 5)), []) AS ejemplos"
    for table, col, allowed, label in [
        (lbl.split(".")[0], lbl.split(".")[1], allowed, lbl) for lbl, allowed in (
            ("deliveries.estatus", config.DELIVERY_STATUSES), ("deliveries.causa_retraso", config.DELAY_CAUSES),
            ("trips.estatus", config.TRIP_STATUSES), ("incidents.tipo", config.INCIDENT_TYPES),
            ("incidents.severidad", config.INCIDENT_SEVERITIES), ("incidents.fuente", config.INCIDENT_SOURCES),
            ("maintenance_orders.tipo", config.MAINTENANCE_TYPES),
            ("maintenance_orders.estatus", config.MAINTENANCE_STATUSES),
            ("vehicles.tipo_vehiculo", config.VEHICLE_TYPES), ("vehicles.estado_operativo", config.VEHICLE_STATES),
            ("vehicles.tipo_combustible", config.FUEL_TYPES), ("drivers.estado", config.DRIVER_STATES),
            ("routes.zona", config.ZONES), ("consignees.tipo_cliente", config.CONSIGNEE_TYPES))])

NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS tabla, '{col}' AS campo, count(*) FILTER (WHERE \"{col}\" IS NULL) AS n_nulos, "
    f"count(*) AS n_filas, 100.0 * count(*) FILTER (WHERE \"{col}\" IS NULL) / count(*) AS pct_nulos FROM {table}"
    for table in ("deliveries", "trips", "incidents", "fuel_loads", "maintenance_orders")
    for col in SCHEMAS[table].fieldNames())

STATUS_TRANSITION_VIOLATIONS_SQL = """
WITH h AS (SELECT _id, list_transform(historial_estatus, lambda x: NULLIF(upper(trim(x.estatus)), '')) AS s
           FROM deliveries WHERE historial_estatus IS NOT NULL AND len(historial_estatus) > 0),
steps AS (SELECT _id, i AS posicion, CASE WHEN i > 1 THEN s[i - 1] END AS desde, s[i] AS hacia
          FROM (SELECT _id, s, unnest(range(1, len(s) + 1)) AS i FROM h))
SELECT _id, CAST(posicion AS INTEGER) AS posicion, desde, hacia FROM steps
WHERE NOT ((posicion = 1 AND coalesce(hacia = 'PROGRAMADA', false))
        OR (posicion > 1 AND desde IS NOT NULL AND hacia IS NOT NULL AND desde || '>' || hacia IN
            ('PROGRAMADA>EN_RUTA', 'PROGRAMADA>CANCELADA', 'EN_RUTA>ENTREGADA', 'EN_RUTA>NO_ENTREGADA',
             'EN_RUTA>CANCELADA')))
"""

FUEL_LOAD_RULE_VIOLATIONS_SQL = """
WITH j AS (SELECT f.*, v._id AS vid, v.capacidad_tanque_litros AS cap, v.tipo_combustible AS vfuel,
                  t._id AS tid, t.vehiculo_id AS tveh
           FROM fuel_loads f LEFT JOIN vehicles v ON v._id = f.vehiculo_id LEFT JOIN trips t ON t._id = f.viaje_id)
SELECT _id, 'VEHICULO_INEXISTENTE' AS regla FROM j WHERE vid IS NULL
UNION ALL SELECT _id, 'CAPACIDAD' FROM j WHERE vid IS NOT NULL AND litros > cap
UNION ALL SELECT _id, 'TIPO' FROM j WHERE vid IS NOT NULL
  AND NULLIF(upper(trim(tipo_combustible)), '') <> NULLIF(upper(trim(vfuel)), '')
UNION ALL SELECT _id, 'VIAJE_AJENO' FROM j WHERE vid IS NOT NULL AND tid IS NOT NULL
  AND tveh IS DISTINCT FROM vehiculo_id
UNION ALL SELECT _id, 'VIAJE_INEXISTENTE' FROM j WHERE vid IS NOT NULL AND viaje_id IS NOT NULL AND tid IS NULL
"""

TRIP_ELIGIBILITY_VIOLATIONS_SQL = """
WITH j AS (SELECT t._id, t.hora_salida_programada AS hs, r._id AS rid, r.activo AS ract, v._id AS vid,
                  v.activo AS vact, v.estado_operativo AS vest, d._id AS did, d.activo AS dact, d.estado AS dest,
                  d.licencia AS lic
           FROM trips t LEFT JOIN routes r ON r._id = t.ruta_id LEFT JOIN vehicles v ON v._id = t.vehiculo_id
           LEFT JOIN drivers d ON d._id = t.operador_id),
m AS (SELECT _id, list_filter([
        CASE WHEN rid IS NULL OR NOT coalesce(ract, true) THEN 'RUTA_INACTIVA' END,
        CASE WHEN vid IS NULL OR coalesce(vest = 'BAJA', false) OR NOT coalesce(vact, true) THEN 'VEHICULO_BAJA' END,
        CASE WHEN did IS NULL OR NOT coalesce(dest = 'ACTIVO', false) OR NOT coalesce(dact, true)
             THEN 'OPERADOR_INACTIVO' END,
        CASE WHEN lic IS NULL OR lic.vigencia IS NULL OR coalesce(lic.vigencia < hs, false) THEN 'LICENCIA' END],
        lambda x: x IS NOT NULL) AS motivos FROM j)
SELECT _id, motivos FROM m WHERE len(motivos) > 0
"""

ROUTE_VEHICLE_PAIRING_SQL = """
WITH stops AS (SELECT DISTINCT r._id AS rid, p.cliente_id AS cid FROM (SELECT _id, unnest(paradas) AS p FROM routes) r),
per AS (SELECT c._id AS cid, count(DISTINCT s.rid) AS n FROM consignees c LEFT JOIN stops s ON s.cid = c._id GROUP BY 1)
SELECT 'RUTA_SIN_PAR' AS regla, r._id AS entidad, 0::BIGINT AS detalle FROM routes r LEFT JOIN vehicles v
  ON v._id = r.vehiculo_asignado_id
  WHERE r.vehiculo_asignado_id IS NOT NULL AND NOT coalesce(v.ruta_asignada_id = r._id, false)
UNION ALL
SELECT 'VEHICULO_SIN_PAR', v._id, 0 FROM vehicles v LEFT JOIN routes r ON r._id = v.ruta_asignada_id
  WHERE v.ruta_asignada_id IS NOT NULL AND NOT coalesce(r.vehiculo_asignado_id = v._id, false)
UNION ALL
SELECT 'VEHICULO_COMPARTIDO', vehiculo_asignado_id, count(DISTINCT _id) FROM routes
  WHERE vehiculo_asignado_id IS NOT NULL GROUP BY 2 HAVING count(DISTINCT _id) >= 2
UNION ALL SELECT 'CLIENTE_SIN_RUTA', cid, 0 FROM per WHERE n = 0
UNION ALL SELECT 'CLIENTE_EN_VARIAS', cid, n FROM per WHERE n >= 2
"""

CAUSE_AND_REFERENCE_VIOLATIONS_SQL = f"""
WITH k AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY viaje_id, cliente_id, orden_parada
                                                        ORDER BY folio_entrega, _id) AS rn FROM deliveries) WHERE rn = 1),
open_trips AS (SELECT * FROM trips WHERE estatus IN ('PROGRAMADO', 'EN_CURSO'))
SELECT 'CAUSA_SIN_RETRASO' AS regla, _id AS entidad FROM k
  WHERE NULLIF(upper(trim(causa_retraso)), '') IS NOT NULL AND NULLIF(upper(trim(causa_retraso)), '') <> 'NINGUNA'
    AND {DELAY_SQL} <= 15
UNION ALL
SELECT 'CLIENTE_INACTIVO_EN_RUTA', c._id FROM consignees c WHERE NOT coalesce(c.activo, true) AND c._id IN (
  SELECT p.cliente_id FROM (SELECT unnest(paradas) AS p FROM routes WHERE coalesce(activo, true)))
UNION ALL
SELECT 'VEHICULO_BAJA_CON_RUTA', v._id FROM vehicles v
  WHERE (coalesce(v.estado_operativo = 'BAJA', false) OR NOT coalesce(v.activo, true))
    AND v._id IN (SELECT vehiculo_asignado_id FROM routes WHERE vehiculo_asignado_id IS NOT NULL)
UNION ALL
SELECT 'OPERADOR_INACTIVO_CON_VIAJE', d._id FROM drivers d
  WHERE (NOT coalesce(d.estado = 'ACTIVO', false) OR NOT coalesce(d.activo, true))
    AND d._id IN (SELECT operador_id FROM open_trips)
UNION ALL
SELECT 'RUTA_INACTIVA_CON_VIAJE', r._id FROM routes r WHERE NOT coalesce(r.activo, true)
  AND r._id IN (SELECT ruta_id FROM open_trips)
"""

FLEET_RECONCILIATION_SQL = """
WITH t AS (SELECT vehiculo_id, max(odometro_final_km) AS odo,
                  sum(CASE WHEN odometro_inicial_km IS NOT NULL AND odometro_final_km IS NOT NULL
                           THEN odometro_final_km - odometro_inicial_km END) AS km, count(*) AS viajes
           FROM trips WHERE estatus = 'FINALIZADO' GROUP BY 1),
m AS (SELECT vehiculo_id, max(fecha_realizada) FILTER (WHERE estatus = 'REALIZADO') AS ult,
             count(*) FILTER (WHERE estatus = 'VENCIDO') AS venc FROM maintenance_orders GROUP BY 1)
SELECT v._id, coalesce(t.odo, v.odometro_actual_km) AS odometro_actual_km, m.ult AS fecha_ultimo_mantenimiento,
       m.ult + INTERVAL 720 HOUR AS fecha_proximo_mantenimiento,
       CASE WHEN coalesce(m.venc, 0) > 0 THEN 'EN_MANTENIMIENTO' ELSE 'DISPONIBLE' END AS estado_operativo,
       t.km AS km_recorridos, coalesce(t.viajes, 0) AS viajes
FROM vehicles v LEFT JOIN t ON t.vehiculo_id = v._id LEFT JOIN m ON m.vehiculo_id = v._id
"""

ROUTE_STOP_VIOLATIONS_SQL = """
WITH r AS (SELECT _id, coalesce(paradas, []) AS p, len(coalesce(paradas, [])) AS n FROM routes),
s AS (SELECT r._id, x.cliente_id AS cid, x.direccion_alias AS alias FROM (SELECT _id, unnest(p) AS x FROM r) r),
c AS (SELECT _id AS cid, activo, list_transform(coalesce(direcciones, []), lambda d: d.alias) AS aliases
      FROM consignees),
j AS (SELECT s._id, s.cid, s.alias, c.cid IS NULL OR NOT coalesce(c.activo, true) AS unknown,
             NOT coalesce(list_contains(coalesce(c.aliases, []), s.alias), false) AS noalias,
             count(*) OVER (PARTITION BY s._id, s.cid) > 1 AS rep
      FROM s LEFT JOIN c ON c.cid = s.cid),
agg AS (SELECT _id, count(*) FILTER (WHERE rep) AS rep, count(*) FILTER (WHERE unknown) AS unk,
               count(*) FILTER (WHERE noalias) AS noalias FROM j GROUP BY 1),
f AS (SELECT r._id, r.n,
             list_sort(list_transform(r.p, lambda x: x.orden)) = range(1, r.n + 1) AS orders_ok,
             r.n < 3 OR r.n > 8 OR len(list_filter(r.p, lambda x: coalesce(x.distancia_desde_anterior_km > 500, false))) > 0
               OR len(list_filter(r.p, lambda x: coalesce(x.tiempo_estimado_min > 600, false))) > 0 AS bad_range,
             coalesce(agg.rep, 0) AS rep, coalesce(agg.unk, 0) AS unk, coalesce(agg.noalias, 0) AS noalias
      FROM r LEFT JOIN agg USING (_id))
SELECT _id, 'SIN_PARADAS' AS regla, CAST(n AS INTEGER) AS n_paradas FROM f WHERE n = 0
UNION ALL SELECT _id, 'NUMERACION', CAST(n AS INTEGER) FROM f WHERE n > 0 AND NOT coalesce(orders_ok, false)
UNION ALL SELECT _id, 'CLIENTE_REPETIDO', CAST(rep AS INTEGER) FROM f WHERE rep > 0
UNION ALL SELECT _id, 'CLIENTE_INEXISTENTE', CAST(unk AS INTEGER) FROM f WHERE unk > 0
UNION ALL SELECT _id, 'ALIAS_INEXISTENTE', CAST(noalias AS INTEGER) FROM f WHERE noalias > 0
UNION ALL SELECT _id, 'RANGO', CAST(n AS INTEGER) FROM f WHERE bad_range
"""


def _rule_sql(table: str, column: str, rule: str, broken: str) -> str:
    # Copies of a trip event count once.
    return (f"SELECT {'DISTINCT' if table == 'trip_events' else ''} '{table}' AS tabla, _id, '{column}' AS campo, "
            f"'{rule}' AS regla, {column if rule == 'CATALOGO' else 'NULL::VARCHAR'} AS valor FROM {table} WHERE {broken}")


SCHEMA_RULE_VIOLATIONS_SQL = "\nUNION ALL ".join(
    [_rule_sql(table, column, "REQUERIDO", f"{column} IS NULL")
     for table, columns in REQUIRED_COLUMNS.items() for column in columns]
    + [_rule_sql(table, "origen_dato", "CATALOGO", f"origen_dato NOT IN {config.PROVENANCES}")
       for table in REQUIRED_COLUMNS]
    + [_rule_sql(table, column, "CATALOGO", f"{column} NOT IN {allowed}")
       for table, catalogues in quality.STORED_CATALOGUES.items() for column, allowed in catalogues.items()]
    + [_rule_sql(table, column, "MINIMO", f"len({column}) = 0") for table, column in quality.FILLED_LISTS.items()])
