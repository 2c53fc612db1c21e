"""Data-quality and business-rule reports over the operational tables.

Each report is a set-based rewrite of a rule that the operational system
checks one document at a time; a violation becomes a row. Array-valued
rules (status histories, stop lists, address lists) are evaluated inside
the row with higher-order functions, so they need no shuffle at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake import config
from fleetlake.functions.columns import is_active, upper_trim
from fleetlake.sources.schemas import REQUIRED_COLUMNS


def union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# ---------------------------------------------------------------- catalogue domains

def domain_violations(df: DataFrame, checks: list[tuple[str, tuple[str, ...], str]], examples: int = 5) -> DataFrame:
    """Per checked column of one table: rows whose trimmed non-null value is outside its catalogue,
    and up to ``examples`` distinct offending values in ascending byte order.

    One pass counts every column of the table; offenders are unpivoted to
    (column, value), made distinct, and the first values per column come
    from a rank filter that Spark applies before the shuffle, so a column
    with many distinct bad values never gathers them in one task.
    """
    conds = {label: (F.trim(F.col(c)), F.col(c).isNotNull() & ~F.trim(F.col(c)).isin(list(allowed)))
             for c, allowed, label in checks}
    counts = df.agg(*[F.count_if(cond).alias(f"_n{i}") for i, (_, cond) in enumerate(conds.values())])
    stack_n = ", ".join(f"'{label}', _n{i}" for i, label in enumerate(conds))
    counts = counts.selectExpr(f"stack({len(conds)}, {stack_n}) AS (columna, n_fuera)")
    offenders = df.select(F.explode(F.array(*[
        F.when(cond, F.struct(F.lit(label).alias("columna"), value.alias("v")))
        for label, (value, cond) in conds.items()])).alias("o")).where(F.col("o").isNotNull()).select("o.*")
    first = (offenders.distinct()
             .withColumn("_r", F.row_number().over(Window.partitionBy("columna").orderBy("v")))
             .where(F.col("_r") <= examples)
             .groupBy("columna").agg(F.sort_array(F.collect_list("v")).alias("ejemplos")))
    return counts.join(first, "columna", "left").select(
        "columna", F.col("n_fuera").cast("long"),
        F.coalesce(F.col("ejemplos"), F.array().cast("array<string>")).alias("ejemplos"))


DOMAIN_CHECKS = {
    "deliveries": [("estatus", config.DELIVERY_STATUSES, "deliveries.estatus"),
                   ("causa_retraso", config.DELAY_CAUSES, "deliveries.causa_retraso")],
    "trips": [("estatus", config.TRIP_STATUSES, "trips.estatus")],
    "incidents": [("tipo", config.INCIDENT_TYPES, "incidents.tipo"),
                  ("severidad", config.INCIDENT_SEVERITIES, "incidents.severidad"),
                  ("fuente", config.INCIDENT_SOURCES, "incidents.fuente")],
    "maintenance_orders": [("tipo", config.MAINTENANCE_TYPES, "maintenance_orders.tipo"),
                           ("estatus", config.MAINTENANCE_STATUSES, "maintenance_orders.estatus")],
    "vehicles": [("tipo_vehiculo", config.VEHICLE_TYPES, "vehicles.tipo_vehiculo"),
                 ("estado_operativo", config.VEHICLE_STATES, "vehicles.estado_operativo"),
                 ("tipo_combustible", config.FUEL_TYPES, "vehicles.tipo_combustible")],
    "drivers": [("estado", config.DRIVER_STATES, "drivers.estado")],
    "routes": [("zona", config.ZONES, "routes.zona")],
    "consignees": [("tipo_cliente", config.CONSIGNEE_TYPES, "consignees.tipo_cliente")],
}


def catalog_domain_check(t) -> DataFrame:
    return union_all([domain_violations(t[table], checks) for table, checks in DOMAIN_CHECKS.items()])


# ---------------------------------------------------------------- referential integrity

FOREIGN_KEYS = (
    ("deliveries", "viaje_id", "trips"),
    ("deliveries", "ruta_id", "routes"),
    ("deliveries", "cliente_id", "consignees"),
    ("deliveries", "vehiculo_id", "vehicles"),
    ("deliveries", "operador_id", "drivers"),
    ("trips", "ruta_id", "routes"),
    ("incidents", "viaje_id", "trips"),
    ("fuel_loads", "vehiculo_id", "vehicles"),
    ("maintenance_orders", "vehiculo_id", "vehicles"),
)


def orphans(child: DataFrame, column: str, parent: DataFrame, label: str) -> DataFrame:
    """Rows whose non-null reference is absent from ``parent._id``, and distinct such values.

    References are counted first, so a value joins once however many rows hold it.
    """
    refs = child.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("_ref")).agg(F.count(F.lit(1)).alias("_n"))
    missing = refs.join(parent.select(F.col("_id").alias("_ref")), "_ref", "left_anti")
    return missing.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("n_huerfanos"),
                       F.count(F.lit(1)).alias("n_valores")).select(
        F.lit(label).alias("relacion"), "n_huerfanos", "n_valores")


def referential_integrity(t) -> DataFrame:
    return union_all([orphans(t[c], col, t[p], f"{c}.{col}->{p}") for c, col, p in FOREIGN_KEYS])


# ---------------------------------------------------------------- profiles

def null_profile(df: DataFrame, table: str) -> DataFrame:
    """Null count per top-level column in one aggregation, unpivoted with ``stack``."""
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)]
    one = df.agg(*aggs)
    stack = ", ".join(f"'{c}', _n{i}" for i, c in enumerate(df.columns))
    long = one.selectExpr("_rows", f"stack({len(df.columns)}, {stack}) AS (campo, n_nulos)")
    return long.select(F.lit(table).alias("tabla"), "campo", "n_nulos", F.col("_rows").alias("n_filas"),
                       (100.0 * F.col("n_nulos") / F.col("_rows")).alias("pct_nulos"))


def raw_delays(deliveries: DataFrame) -> DataFrame:
    """All rows (no de-duplication) with both times, with their 1-dp delay."""
    from fleetlake.functions.columns import minutes_1dp
    return (deliveries.where(F.col("hora_real_llegada").isNotNull() & F.col("hora_estimada_llegada").isNotNull())
                      .select(minutes_1dp("hora_estimada_llegada", "hora_real_llegada").alias("retraso_min")))


def delay_target_stats(delays: DataFrame) -> DataFrame:
    return delays.agg(F.count(F.lit(1)).alias("n"), F.avg("retraso_min").alias("media"),
                      F.stddev_pop("retraso_min").alias("desviacion"), F.min("retraso_min").alias("minimo"),
                      F.max("retraso_min").alias("maximo"),
                      F.count_if(F.col("retraso_min") > config.LATE_THRESHOLD_MIN).alias("retrasadas"))


def value_at_ranks(values: DataFrame, col: str, ranks: DataFrame) -> DataFrame:
    """The value at each 0-based rank of the ascending order of ``col``.

    Uses the value histogram (``groupBy(value).count()``, bounded by the
    number of distinct values, here 0.1-minute delays) and a running count
    over it, instead of sorting every row.
    """
    hist = values.groupBy(col).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.orderBy(col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = hist.withColumn("_hi", F.sum("_c").over(w)).withColumn("_lo", F.col("_hi") - F.col("_c"))
    return ranks.join(hist, (ranks["rank"] >= hist["_lo"]) & (ranks["rank"] < hist["_hi"]), "inner").select(
        "name", F.col(col).alias("value"))


def rank_quartile_preview(delays: DataFrame) -> DataFrame:
    n = delays.agg(F.count(F.lit(1)).alias("n"))
    ranks = n.select(F.explode(F.array(
        F.struct(F.lit("q1").alias("name"), F.floor(F.col("n") / 4).alias("rank")),
        F.struct(F.lit("q3").alias("name"), F.floor(3 * F.col("n") / 4).alias("rank")))).alias("r")).select("r.*")
    vals = value_at_ranks(delays, "retraso_min", ranks)
    q = vals.agg(F.max(F.when(F.col("name") == "q1", F.col("value"))).alias("q1"),
                 F.max(F.when(F.col("name") == "q3", F.col("value"))).alias("q3"))
    q = q.withColumn("iqr", F.col("q3") - F.col("q1")) \
         .withColumn("limite_inferior", F.col("q1") - 1.5 * F.col("iqr")) \
         .withColumn("limite_superior", F.col("q3") + 1.5 * F.col("iqr"))
    out = delays.crossJoin(F.broadcast(q.select("limite_inferior", "limite_superior"))).agg(
        F.count_if((F.col("retraso_min") < F.col("limite_inferior"))
                   | (F.col("retraso_min") > F.col("limite_superior"))).alias("fuera"))
    return n.crossJoin(q).crossJoin(out).select("n", "q1", "q3", "iqr", "limite_inferior", "limite_superior", "fuera")


COVERAGE = (("deliveries", "fecha"), ("trips", "fecha"), ("incidents", "fecha_hora_inicio"),
            ("fuel_loads", "fecha"), ("maintenance_orders", "fecha_programada"), ("trip_events", "fecha_hora"))


def time_coverage(t) -> DataFrame:
    return union_all([
        t[name].agg(F.min(ts).alias("desde"), F.max(ts).alias("hasta"), F.count(F.lit(1)).alias("n_filas"),
                    F.count("origen_dato").alias("con_origen"),
                    F.count_if(F.col("origen_dato") == "SIMULADO").alias("simulados"))
        .select(F.lit(name).alias("tabla"), "desde", "hasta", "n_filas", "con_origen", "simulados")
        for name, ts in COVERAGE])


BUSINESS_KEYS = (
    ("consignees", "codigo_cliente"), ("vehicles", "codigo_vehiculo"), ("vehicles", "placa"),
    ("drivers", "codigo_operador"), ("drivers", "licencia.numero"), ("routes", "codigo_ruta"),
    ("trips", "folio_viaje"), ("deliveries", "folio_entrega"), ("incidents", "folio_incidente"),
    ("fuel_loads", "folio_carga"), ("maintenance_orders", "folio_mantenimiento"),
)


def business_key_uniqueness(t) -> DataFrame:
    return union_all([
        t[table].select(F.col(col).alias("valor")).where(F.col("valor").isNotNull())
        .groupBy("valor").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
        .select(F.lit(f"{table}.{col}").alias("clave"), "valor", "n")
        for table, col in BUSINESS_KEYS])


# ---------------------------------------------------------------- declared rules

# Columns whose stored text must be one of these values, besides origen_dato in every table.
STORED_CATALOGUES = {
    "vehicles": {"estado_operativo": config.VEHICLE_STATES},
    "drivers": {"estado": config.DRIVER_STATES},
    "trips": {"estatus": config.TRIP_STATUSES},
    "deliveries": {"estatus": config.DELIVERY_STATUSES},
    "incidents": {"tipo": config.INCIDENT_TYPES, "fuente": config.INCIDENT_SOURCES},
    "maintenance_orders": {"estatus": config.MAINTENANCE_STATUSES},
    "trip_events": {"tipo_evento": config.TRIP_EVENT_TYPES},
}
FILLED_LISTS = {"consignees": "direcciones", "routes": "paradas"}


def schema_rule_violations(t) -> DataFrame:
    """One row per table row and broken rule: REQUERIDO, CATALOGO (exact text) or MINIMO (empty list).

    Each table is read once and its rows are checked in place. Only the
    breaches of trip events are shuffled, since redelivered events count once.
    """
    def breach(column: str, rule: str, broken: Column) -> Column:
        value = F.col(column) if rule == "CATALOGO" else F.lit(None).cast("string")
        return F.when(broken, F.struct(F.lit(column).alias("campo"), F.lit(rule).alias("regla"), value.alias("valor")))

    def of_table(table: str) -> DataFrame:
        checks = [breach(column, "REQUERIDO", F.col(column).isNull()) for column in REQUIRED_COLUMNS[table]]
        catalogues = {"origen_dato": config.PROVENANCES, **STORED_CATALOGUES.get(table, {})}
        checks += [breach(column, "CATALOGO", ~F.col(column).isin(*allowed)) for column, allowed in catalogues.items()]
        if table in FILLED_LISTS:
            checks.append(breach(FILLED_LISTS[table], "MINIMO", F.size(FILLED_LISTS[table]) == 0))
        found = t[table].select(F.lit(table).alias("tabla"), "_id",
                                F.explode(F.array_compact(F.array(*checks))).alias("falla")).select(
            "tabla", "_id", "falla.*")
        return found.dropDuplicates(["_id", "campo", "regla"]) if table == "trip_events" else found

    return union_all([of_table(table) for table in REQUIRED_COLUMNS])


# ---------------------------------------------------------------- routes, consignees

def route_stop_violations(routes: DataFrame, consignees: DataFrame) -> DataFrame:
    """Stop-list rules per route; one row per (route, broken rule) with the stops involved."""
    stops = routes.select("_id", F.posexplode("paradas").alias("_pos", "p"))
    cons = consignees.select(F.col("_id").alias("_cid"), F.col("activo").alias("_cact"),
                             F.transform(F.coalesce(F.col("direcciones"), F.array()), lambda d: d["alias"])
                             .alias("_aliases"))
    s = stops.join(cons, stops["p.cliente_id"] == cons["_cid"], "left")
    rep = Window.partitionBy(F.col("_id"), F.col("p.cliente_id"))
    s = (s.withColumn("_rep", F.count(F.lit(1)).over(rep) > 1)
          .withColumn("_unknown", F.col("_cid").isNull() | ~F.coalesce(F.col("_cact"), F.lit(True)))
          .withColumn("_noalias", ~F.coalesce(F.array_contains(F.coalesce(F.col("_aliases"), F.array().cast("array<string>")),
                                                               F.col("p.direccion_alias")), F.lit(False))))
    per = s.groupBy("_id").agg(F.count_if(F.col("_rep")).alias("rep"), F.count_if(F.col("_unknown")).alias("unk"),
                               F.count_if(F.col("_noalias")).alias("noalias"))
    stops_arr = F.coalesce(F.col("paradas"), F.array())
    n = F.size(stops_arr)
    orders_ok = F.array_sort(F.transform(stops_arr, lambda p: p["orden"])) == F.sequence(F.lit(1), F.greatest(n, F.lit(1)))
    bad_range = ((n < 3) | (n > 8)
                 | F.exists(stops_arr, lambda p: F.coalesce(p["distancia_desde_anterior_km"] > 500, F.lit(False)))
                 | F.exists(stops_arr, lambda p: F.coalesce(p["tiempo_estimado_min"] > 600, F.lit(False))))
    r = routes.select("_id", n.alias("n"), orders_ok.alias("orders_ok"), bad_range.alias("bad_range")).join(
        per, "_id", "left")
    checks = [
        ("SIN_PARADAS", F.col("n") == 0, F.col("n")),
        ("NUMERACION", (F.col("n") > 0) & ~F.coalesce(F.col("orders_ok"), F.lit(False)), F.col("n")),
        ("CLIENTE_REPETIDO", F.coalesce(F.col("rep"), F.lit(0)) > 0, F.col("rep")),
        ("CLIENTE_INEXISTENTE", F.coalesce(F.col("unk"), F.lit(0)) > 0, F.col("unk")),
        ("ALIAS_INEXISTENTE", F.coalesce(F.col("noalias"), F.lit(0)) > 0, F.col("noalias")),
        ("RANGO", F.col("bad_range"), F.col("n")),
    ]
    return union_all([r.where(cond).select("_id", F.lit(rule).alias("regla"), cnt.cast("int").alias("n_paradas"))
                      for rule, cond, cnt in checks])


def route_vehicle_pairing(routes: DataFrame, vehicles: DataFrame, consignees: DataFrame) -> DataFrame:
    r = routes.select(F.col("_id").alias("r_id"), F.col("vehiculo_asignado_id").alias("r_veh"))
    v = vehicles.select(F.col("_id").alias("v_id"), F.col("ruta_asignada_id").alias("v_route"))
    route_side = (r.where(F.col("r_veh").isNotNull()).join(v, F.col("r_veh") == F.col("v_id"), "left")
                   .where(~F.coalesce(F.col("v_route") == F.col("r_id"), F.lit(False)))
                   .select(F.lit("RUTA_SIN_PAR").alias("regla"), F.col("r_id").alias("entidad"),
                           F.lit(0).cast("long").alias("detalle")))
    vehicle_side = (v.where(F.col("v_route").isNotNull()).join(r, F.col("v_route") == F.col("r_id"), "left")
                     .where(~F.coalesce(F.col("r_veh") == F.col("v_id"), F.lit(False)))
                     .select(F.lit("VEHICULO_SIN_PAR").alias("regla"), F.col("v_id").alias("entidad"),
                             F.lit(0).cast("long").alias("detalle")))
    shared = (r.where(F.col("r_veh").isNotNull()).groupBy("r_veh").agg(F.countDistinct("r_id").alias("detalle"))
               .where(F.col("detalle") >= 2)
               .select(F.lit("VEHICULO_COMPARTIDO").alias("regla"), F.col("r_veh").alias("entidad"), "detalle"))
    stops = routes.select(F.col("_id").alias("r_id"), F.explode("paradas").alias("p")).select(
        "r_id", F.col("p.cliente_id").alias("c_id"))
    per_client = stops.groupBy("c_id").agg(F.countDistinct("r_id").alias("n"))
    c = consignees.select(F.col("_id").alias("c_id")).join(per_client, "c_id", "left")
    c = c.withColumn("n", F.coalesce(F.col("n"), F.lit(0)).cast("long"))
    none = c.where(F.col("n") == 0).select(F.lit("CLIENTE_SIN_RUTA").alias("regla"), F.col("c_id").alias("entidad"),
                                           F.lit(0).cast("long").alias("detalle"))
    many = c.where(F.col("n") >= 2).select(F.lit("CLIENTE_EN_VARIAS").alias("regla"), F.col("c_id").alias("entidad"),
                                           F.col("n").alias("detalle"))
    return union_all([route_side, vehicle_side, shared, none, many])


def principal_address_check(consignees: DataFrame) -> DataFrame:
    dirs = F.coalesce(F.col("direcciones"), F.array())
    principals = F.filter(dirs, lambda d: F.coalesce(d["principal"], F.lit(False)))
    n_dirs = F.size(dirs)
    alias = F.coalesce(F.try_element_at(principals, F.lit(1))["alias"],
                       F.when(n_dirs == 1, F.try_element_at(dirs, F.lit(1))["alias"]))
    df = consignees.select("_id", n_dirs.cast("int").alias("n_direcciones"),
                           F.size(principals).cast("int").alias("n_principales"), alias.alias("alias_efectivo"))
    return df.where(F.col("n_principales") != 1)


# ---------------------------------------------------------------- histories and sequences

def status_transition_violations(deliveries: DataFrame) -> DataFrame:
    """Steps of each status history that are not allowed; evaluated inside the row (no shuffle)."""
    allowed = [f"{a}>{b}" for a, nexts in config.DELIVERY_TRANSITIONS.items() for b in nexts]
    hist = F.transform("historial_estatus", lambda x: upper_trim(x["estatus"]))
    df = deliveries.select("_id", hist.alias("h")).where(F.col("h").isNotNull() & (F.size("h") > 0))
    steps = F.transform(F.sequence(F.lit(1), F.size("h")), lambda i: F.struct(
        i.alias("posicion"),
        F.when(i > 1, F.element_at(F.col("h"), i - 1)).alias("desde"),
        F.element_at(F.col("h"), i).alias("hacia")))
    s = df.select("_id", F.explode(steps).alias("s")).select("_id", "s.*")
    ok_first = (F.col("posicion") == 1) & F.coalesce(F.col("hacia") == config.DELIVERY_FIRST_STATUS, F.lit(False))
    ok_step = (F.col("posicion") > 1) & F.col("desde").isNotNull() & F.col("hacia").isNotNull() & \
        F.concat_ws(">", "desde", "hacia").isin(allowed)
    return s.where(~(ok_first | ok_step)).select("_id", F.col("posicion").cast("int"), "desde", "hacia")


def odometer_sequence_violations(fuel: DataFrame) -> DataFrame:
    """Loads whose odometer is not above the previous load's or not below the next one's.

    Neighbours come from :func:`features.neighbours` (windows per vehicle
    and day, stitched across days), so a vehicle with a large share of the
    loads is not one task.
    """
    from fleetlake.operators.features import neighbours

    df = neighbours(fuel.where(F.col("vehiculo_id").isNotNull()).select("_id", "vehiculo_id", "fecha", "odometro_km"),
                    "vehiculo_id", "fecha", "_id", "odometro_km")
    prev = df.where(F.col("_has_prev") & (F.col("odometro_km") <= F.col("_prev"))).select(
        "_id", "vehiculo_id", F.lit("ANTERIOR").alias("regla"), "odometro_km", F.col("_prev").alias("odometro_vecino"))
    nxt = df.where(F.col("_has_next") & (F.col("odometro_km") >= F.col("_next"))).select(
        "_id", "vehiculo_id", F.lit("SIGUIENTE").alias("regla"), "odometro_km", F.col("_next").alias("odometro_vecino"))
    return prev.unionByName(nxt)


def fuel_load_rule_violations(fuel: DataFrame, vehicles: DataFrame, trips: DataFrame) -> DataFrame:
    v = vehicles.select(F.col("_id").alias("_vid"), "capacidad_tanque_litros",
                        F.col("tipo_combustible").alias("_vfuel"))
    tr = trips.select(F.col("_id").alias("_tid"), F.col("vehiculo_id").alias("_tveh"))
    df = fuel.join(v, fuel["vehiculo_id"] == v["_vid"], "left").join(tr, fuel["viaje_id"] == tr["_tid"], "left")
    known = F.col("_vid").isNotNull()
    rules = [
        ("VEHICULO_INEXISTENTE", ~known),
        ("CAPACIDAD", known & (F.col("litros") > F.col("capacidad_tanque_litros"))),
        ("TIPO", known & (upper_trim("tipo_combustible") != upper_trim("_vfuel"))),
        ("VIAJE_AJENO", known & F.col("_tid").isNotNull() & ~F.col("_tveh").eqNullSafe(F.col("vehiculo_id"))),
        ("VIAJE_INEXISTENTE", known & F.col("viaje_id").isNotNull() & F.col("_tid").isNull()),
    ]
    flags = F.array_compact(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(name)) for name, c in rules]))
    return df.select("_id", F.explode(flags).alias("regla"))


def resource_conflicts(trips: DataFrame, orders: DataFrame) -> DataFrame:
    open_trips = trips.where(F.col("estatus").isin(list(config.OPEN_TRIP_STATUSES)))
    live = trips.where(~F.coalesce(F.col("estatus") == "CANCELADO", F.lit(False)))
    open_orders = orders.where(F.col("estatus").isin(list(config.OPEN_MAINTENANCE_STATUSES)))

    def conflicts(df, key: Column, kind: str):
        return (df.where(key.isNotNull()).groupBy(key.alias("recurso"))
                  .agg(F.count(F.lit(1)).alias("n"), F.sort_array(F.collect_list("_id")).alias("ids"))
                  .where(F.col("n") >= 2).select(F.lit(kind).alias("tipo"), "recurso", "n", "ids"))

    route_day = F.when(F.col("ruta_id").isNotNull(),
                       F.concat(F.col("ruta_id"), F.lit("|"), F.date_format("fecha", "yyyy-MM-dd")))
    return union_all([conflicts(open_trips, F.col("vehiculo_id"), "VEHICULO_VIAJES"),
                      conflicts(open_trips, F.col("operador_id"), "OPERADOR_VIAJES"),
                      conflicts(live, route_day, "RUTA_DIA"),
                      conflicts(open_orders, F.col("vehiculo_id"), "VEHICULO_MANTENIMIENTO")])


def trip_eligibility_violations(trips: DataFrame, routes: DataFrame, vehicles: DataFrame,
                                drivers: DataFrame) -> DataFrame:
    r = routes.select(F.col("_id").alias("_rid"), F.col("activo").alias("_ract"))
    v = vehicles.select(F.col("_id").alias("_vid"), F.col("activo").alias("_vact"), "estado_operativo")
    d = drivers.select(F.col("_id").alias("_did"), F.col("activo").alias("_dact"), "estado", "licencia")
    df = (trips.join(r, trips["ruta_id"] == r["_rid"], "left")
               .join(v, trips["vehiculo_id"] == v["_vid"], "left")
               .join(d, trips["operador_id"] == d["_did"], "left"))
    reasons = [
        ("RUTA_INACTIVA", F.col("_rid").isNull() | ~is_active("_ract")),
        ("VEHICULO_BAJA", F.col("_vid").isNull() | F.coalesce(F.col("estado_operativo") == "BAJA", F.lit(False))
         | ~is_active("_vact")),
        ("OPERADOR_INACTIVO", F.col("_did").isNull() | ~F.coalesce(F.col("estado") == "ACTIVO", F.lit(False))
         | ~is_active("_dact")),
        ("LICENCIA", F.col("licencia").isNull() | F.col("licencia.vigencia").isNull()
         | F.coalesce(F.col("licencia.vigencia") < F.col("hora_salida_programada"), F.lit(False))),
    ]
    motivos = F.array_compact(F.array(*[F.when(c, F.lit(name)) for name, c in reasons]))
    return df.select("_id", motivos.alias("motivos")).where(F.size("motivos") > 0)


def trip_closing_violations(trips: DataFrame, vehicles: DataFrame) -> DataFrame:
    v = vehicles.select(F.col("_id").alias("_vid"), F.col("odometro_actual_km").alias("_vodo"))
    df = trips.join(v, trips["vehiculo_id"] == v["_vid"], "left")
    rules = [
        ("ODOMETRO", F.col("odometro_final_km") <= F.col("odometro_inicial_km")),
        ("REGRESO", F.col("hora_regreso_real") <= F.col("hora_salida_real")),
        ("ODOMETRO_VEHICULO", F.col("odometro_inicial_km") < F.col("_vodo")),
        ("FINALIZADO_INCOMPLETO", (F.col("estatus") == "FINALIZADO")
         & (F.col("hora_salida_real").isNull() | F.col("hora_regreso_real").isNull()
            | F.col("odometro_inicial_km").isNull() | F.col("odometro_final_km").isNull())),
    ]
    flags = F.array_compact(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(n)) for n, c in rules]))
    return df.select("_id", F.explode(flags).alias("regla"))


def cause_and_reference_violations(kept: DataFrame, routes: DataFrame, consignees: DataFrame,
                                   vehicles: DataFrame, drivers: DataFrame, trips: DataFrame) -> DataFrame:
    from fleetlake.functions.columns import minutes_1dp
    cause = upper_trim("causa_retraso")
    delay = minutes_1dp("hora_estimada_llegada", "hora_real_llegada")
    c1 = kept.where(cause.isNotNull() & (cause != config.NO_CAUSE) & (delay <= config.LATE_THRESHOLD_MIN)).select(
        F.lit("CAUSA_SIN_RETRASO").alias("regla"), F.col("_id").alias("entidad"))
    live_route_stops = (routes.where(is_active()).select(F.explode("paradas").alias("p"))
                              .select(F.col("p.cliente_id").alias("_id")).distinct())
    c2 = (consignees.where(~is_active()).join(live_route_stops, "_id", "left_semi")
                    .select(F.lit("CLIENTE_INACTIVO_EN_RUTA").alias("regla"), F.col("_id").alias("entidad")))
    assigned = routes.select(F.col("vehiculo_asignado_id").alias("_id")).where(F.col("_id").isNotNull()).distinct()
    c3 = (vehicles.where(F.coalesce(F.col("estado_operativo") == "BAJA", F.lit(False)) | ~is_active())
                  .join(assigned, "_id", "left_semi")
                  .select(F.lit("VEHICULO_BAJA_CON_RUTA").alias("regla"), F.col("_id").alias("entidad")))
    open_trips = trips.where(F.col("estatus").isin(list(config.OPEN_TRIP_STATUSES)))
    c4 = (drivers.where(~F.coalesce(F.col("estado") == "ACTIVO", F.lit(False)) | ~is_active())
                 .join(open_trips.select(F.col("operador_id").alias("_id")), "_id", "left_semi")
                 .select(F.lit("OPERADOR_INACTIVO_CON_VIAJE").alias("regla"), F.col("_id").alias("entidad")))
    c5 = (routes.where(~is_active()).join(open_trips.select(F.col("ruta_id").alias("_id")), "_id", "left_semi")
                .select(F.lit("RUTA_INACTIVA_CON_VIAJE").alias("regla"), F.col("_id").alias("entidad")))
    return union_all([c1, c2, c3, c4, c5])


# ---------------------------------------------------------------- reconciliations

def fleet_reconciliation(vehicles: DataFrame, trips: DataFrame, orders: DataFrame) -> DataFrame:
    """Per vehicle: odometer, last and next maintenance, state and distance recomputed from operations."""
    fin = trips.where(F.col("estatus") == "FINALIZADO")
    t = fin.groupBy("vehiculo_id").agg(
        F.max("odometro_final_km").alias("_odo"),
        F.sum(F.when(F.col("odometro_inicial_km").isNotNull() & F.col("odometro_final_km").isNotNull(),
                     F.col("odometro_final_km") - F.col("odometro_inicial_km"))).alias("km_recorridos"),
        F.count(F.lit(1)).alias("viajes"))
    m = orders.groupBy("vehiculo_id").agg(
        F.max(F.when(F.col("estatus") == "REALIZADO", F.col("fecha_realizada"))).alias("fecha_ultimo_mantenimiento"),
        F.count_if(F.col("estatus") == "VENCIDO").alias("_vencidas"))
    df = (vehicles.select("_id", "odometro_actual_km")
                  .join(t, vehicles["_id"] == t["vehiculo_id"], "left").drop("vehiculo_id")
                  .join(m, vehicles["_id"] == m["vehiculo_id"], "left").drop("vehiculo_id"))
    return df.select(
        "_id", F.coalesce(F.col("_odo"), F.col("odometro_actual_km")).alias("odometro_actual_km"),
        "fecha_ultimo_mantenimiento",
        F.timestamp_add("DAY", F.lit(config.MAINTENANCE_PERIOD_DAYS), F.col("fecha_ultimo_mantenimiento"))
         .alias("fecha_proximo_mantenimiento"),
        F.when(F.coalesce(F.col("_vencidas"), F.lit(0)) > 0, "EN_MANTENIMIENTO").otherwise("DISPONIBLE")
         .alias("estado_operativo"),
        "km_recorridos", F.coalesce(F.col("viajes"), F.lit(0)).cast("long").alias("viajes"))


def merge_by_key(base: DataFrame, updates: DataFrame, key: str = "_id",
                 touched: str = "fecha_modificacion", now: Column | None = None) -> DataFrame:
    """Set the columns of ``updates`` in the rows of ``base`` with the same key; bump the modification time
    of rows whose values changed. Columns that ``base`` lacks are added, null without an update. Other
    columns and unmatched rows are untouched."""
    cols = [c for c in updates.columns if c != key]
    u = updates.select(F.col(key).alias("_k"), *[F.col(c).alias(f"_u_{c}") for c in cols])
    base = base.select("*", *[F.lit(None).cast(updates.schema[c].dataType).alias(c) for c in cols if c not in base.columns])
    df = base.join(u, base[key] == u["_k"], "left")
    changed = F.lit(False)
    for c in cols:
        changed = changed | (F.col("_k").isNotNull() & ~F.col(c).eqNullSafe(F.col(f"_u_{c}").cast(base.schema[c].dataType)))
    out = df.select(*[
        (F.when(F.col("_k").isNotNull(), F.col(f"_u_{c}").cast(base.schema[c].dataType)).otherwise(F.col(c)).alias(c)
         if c in cols else
         (F.when(changed, now if now is not None else F.current_timestamp()).otherwise(F.col(c)).alias(c)
          if c == touched else F.col(c)))
        for c in base.columns])
    return out


def delivered_counts(kept: DataFrame, catalogue: DataFrame, key: str, kind: str) -> DataFrame:
    """Delivered (ENTREGADA) counts per catalogue row, 0 when none."""
    delivered = kept.where(upper_trim("estatus") == "ENTREGADA").groupBy(key).agg(
        F.count(F.lit(1)).alias("entregadas"))
    df = catalogue.select("_id").join(delivered, catalogue["_id"] == delivered[key], "left").drop(key)
    return df.select(F.lit(kind).alias("entidad"), "_id",
                     F.coalesce(F.col("entregadas"), F.lit(0)).cast("long").alias("entregadas"))


def counter_summary(counts: DataFrame) -> DataFrame:
    return counts.groupBy("entidad").agg(
        F.min("entregadas").alias("minimo"), F.avg("entregadas").alias("media"), F.max("entregadas").alias("maximo"),
        F.sum("entregadas").alias("suma"), F.count_if(F.col("entregadas") == 0).alias("sin_entregas"))

