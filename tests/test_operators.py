"""Operator tests on small rows built here, including odd rows (nulls, ties, repeats)."""

import datetime as dt
import math

import pytest

from fleetlake.functions.columns import minutes_1dp
from fleetlake.operators import cleaning, features, operations, quality

UTC = dt.timezone.utc


def ts(*args):
    return dt.datetime(*args, tzinfo=UTC)


def test_delay_rounds_half_away_from_zero(spark):
    base = ts(2026, 1, 5, 8, 0, 0)
    cases = [(3, 0.1), (-3, -0.1), (2.9, 0.0), (9, 0.2), (-9, -0.2), (63, 1.1), (0, 0.0), (900.000001, 15.0)]
    rows = [(base, base + dt.timedelta(seconds=s)) for s, _ in cases] + [(base, None)]
    df = spark.createDataFrame(rows, "a timestamp, b timestamp")
    got = [r[0] for r in df.select(minutes_1dp("a", "b")).collect()]
    assert got[:-1] == [want for _, want in cases]
    assert got[-1] is None


def test_business_key_keeps_smallest_folio(spark):
    rows = [("1", "ENT-1-D", "v", "c", 1), ("2", "ENT-1", "v", "c", 1), ("3", "ENT-2", "v", "c", 2),
            ("4", "ENT-3", "v", "d", 1), ("5", "ENT-3", "v", "d", 1)]
    df = spark.createDataFrame(rows, "_id string, folio_entrega string, viaje_id string, cliente_id string, "
                                     "orden_parada int")
    kept = sorted(r["_id"] for r in cleaning.dedupe_deliveries(df).collect())
    assert kept == ["2", "3", "4"]
    groups = cleaning.duplicate_key_groups(df).orderBy("cliente_id").collect()
    assert [(g["n"], g["folios"], g["excedente"]) for g in groups] == [
        (2, ["ENT-1", "ENT-1-D"], 1), (2, ["ENT-3", "ENT-3"], 1)]


def _brute_asof(left, right):
    out = {}
    for lid, key, t in left:
        cands = [rt for k, rt in right if k == key and rt <= t]
        out[lid] = max(cands) if cands else None
    return out


def test_asof_join_matches_brute_force(spark):
    left = [("a", "v1", ts(2026, 1, 10)), ("b", "v1", ts(2026, 1, 5)), ("c", "v1", ts(2026, 1, 20)),
            ("d", "v2", ts(2026, 1, 1)), ("e", "v3", ts(2026, 1, 3)), ("f", "v1", ts(2026, 1, 12, 6))]
    right = [("v1", ts(2026, 1, 5)), ("v1", ts(2026, 1, 12, 5)), ("v1", ts(2026, 1, 12, 7)),
             ("v2", ts(2026, 1, 2)), ("v1", ts(2026, 1, 5)), (None, ts(2026, 1, 1))]
    ldf = spark.createDataFrame(left, "_id string, vehiculo_id string, fecha timestamp")
    rdf = spark.createDataFrame(right, "vehiculo_id string, fecha_realizada timestamp")
    got = {r["_id"]: r["m"] for r in features.asof_backward(
        ldf, rdf, by="vehiculo_id", left_ts="fecha", right_ts="fecha_realizada", value="m").collect()}
    want = _brute_asof(left, [r for r in right if r[0] is not None])
    assert {k: (v.astimezone(UTC) if v else None) for k, v in got.items()} == want


def test_daily_sequence_has_no_gaps(spark):
    rows = [("x1", ts(2026, 1, 1, 8, 0, 1)), ("x0", ts(2026, 1, 1, 8, 0, 1)), ("x2", ts(2026, 1, 1, 23, 59)),
            ("x3", ts(2026, 1, 2, 0, 0)), ("x4", ts(2026, 1, 1, 7, 0))]
    df = spark.createDataFrame(rows, "_id string, fecha_hora_inicio timestamp")
    seq = operations.daily_sequence(df, "fecha_hora_inicio", "_id")
    got = {r["_id"]: r["f"] for r in seq.select("_id", operations.folio("INC", "fecha_hora_inicio", "_seq").alias("f"))
           .collect()}
    assert got == {"x4": "INC-20260101-0001", "x0": "INC-20260101-0002", "x1": "INC-20260101-0003",
                   "x2": "INC-20260101-0004", "x3": "INC-20260102-0001"}


def test_status_transitions(spark):
    step = "struct<estatus:string,fecha_hora:timestamp,usuario:string,motivo:string>"
    rows = [("ok", [("PROGRAMADA",), ("EN_RUTA",), ("ENTREGADA",)]),
            ("skip", [("PROGRAMADA",), ("ENTREGADA",)]),
            ("first", [(" en_ruta ",), ("ENTREGADA",)]),
            ("after_end", [("PROGRAMADA",), ("CANCELADA",), ("EN_RUTA",)]),
            ("empty", []), ("none", None)]
    data = [(i, None if h is None else [(s[0], None, None, None) for s in h]) for i, h in rows]
    df = spark.createDataFrame(data, f"_id string, historial_estatus array<{step}>")
    got = sorted(tuple(r) for r in quality.status_transition_violations(df).collect())
    assert got == [("after_end", 3, "CANCELADA", "EN_RUTA"), ("first", 1, None, "EN_RUTA"),
                   ("skip", 2, "PROGRAMADA", "ENTREGADA")]


def test_eta_pairs_accumulate_in_start_order(spark):
    d = spark.createDataFrame(
        [("e1", "t1", ts(2026, 1, 1, 10), None, "PROGRAMADA"),
         ("e2", "t1", ts(2026, 1, 1, 11), ts(2026, 1, 1, 9), "ENTREGADA"),
         ("e3", "t1", ts(2026, 1, 1, 12), None, " cancelada")],
        "_id string, viaje_id string, hora_estimada_llegada timestamp, hora_real_llegada timestamp, estatus string")
    inc = spark.createDataFrame(
        [("i2", "t1", ts(2026, 1, 1, 9, 30), None, 20.0), ("i1", "t1", ts(2026, 1, 1, 8), ts(2026, 1, 1, 8, 10), None),
         ("i3", "t1", ts(2026, 1, 1, 9), None, None), ("i4", None, ts(2026, 1, 1, 7), None, 5.0)],
        "_id string, viaje_id string, fecha_hora_inicio timestamp, fecha_hora_fin timestamp, "
        "tiempo_perdido_estimado_min double")
    got = sorted((r["entrega_id"], r["incidente_id"], r["eta_anterior"].astimezone(UTC), r["eta_nuevo"].astimezone(UTC))
                 for r in operations.eta_pairs(d, inc).collect())
    assert got == [("e1", "i1", ts(2026, 1, 1, 10), ts(2026, 1, 1, 10, 10)),
                   ("e1", "i2", ts(2026, 1, 1, 10, 10), ts(2026, 1, 1, 10, 30)),
                   ("e2", "i1", ts(2026, 1, 1, 11), ts(2026, 1, 1, 11, 10))]


def test_schema_mismatch_fails(spark, tmp_path):
    from fleetlake.sources.tables import SchemaMismatch, read_table

    spark.createDataFrame([("a", 1)], "_id string, anio string").write.parquet(str(tmp_path / "vehicles.parquet"))
    with pytest.raises(SchemaMismatch):
        read_table(spark, str(tmp_path), "vehicles")


def test_route_totals_with_empty_and_null_stops(spark):
    stop = "struct<orden:int,cliente_id:string,direccion_alias:string,distancia_desde_anterior_km:double," \
           "tiempo_estimado_min:double>"
    df = spark.createDataFrame([("r1", [(1, "c", "a", 10.0, 30.0), (2, "d", "a", 5.0, None)]), ("r2", []), ("r3", None)],
                               f"_id string, paradas array<{stop}>")
    got = {r["_id"]: (r["numero_paradas"], r["distancia_total_km"], r["velocidad_efectiva_kmh"])
           for r in features.route_totals(df).collect()}
    assert got == {"r1": (2, 15.0, 30.0), "r2": (0, 0.0, None), "r3": (0, 0.0, None)}


def test_neighbours_match_plain_lag_lead(spark):
    import random

    rnd = random.Random(7)
    rows = []
    for i in range(300):
        key = "hot" if i % 3 else f"v{i % 7}"
        t = ts(2026, 1, 1) + dt.timedelta(hours=rnd.randrange(0, 24 * 20))
        rows.append((f"id{i:03d}", key, t, float(rnd.randrange(0, 50)) if i % 11 else None))
    df = spark.createDataFrame(rows, "_id string, k string, t timestamp, v double")
    got = {r["_id"]: (r["_prev"], r["_has_prev"], r["_next"], r["_has_next"])
           for r in features.neighbours(df, "k", "t", "_id", "v").collect()}
    want = {}
    for key in {r[1] for r in rows}:
        seq = sorted((r for r in rows if r[1] == key), key=lambda r: (r[2], r[0]))
        for j, r in enumerate(seq):
            want[r[0]] = (seq[j - 1][3] if j else None, j > 0,
                          seq[j + 1][3] if j + 1 < len(seq) else None, j + 1 < len(seq))
    assert got == want
