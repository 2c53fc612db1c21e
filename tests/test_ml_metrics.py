"""Model metrics and helpers against brute-force computations on built rows."""

import itertools
import math


def _auc_brute(labels, scores):
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    return wins / (len(pos) * len(neg))


def test_approx_quantiles_within_rank_error(spark, mid_dir):
    from fleetlake.operators import cleaning
    from fleetlake.plans import profiling
    from fleetlake.sources.tables import read_table

    got = profiling.approx_delay_quantiles(spark, mid_dir).collect()
    values = sorted(r[0] for r in cleaning.ok_deliveries(read_table(spark, mid_dir, "deliveries"))
                    .select("retraso_min").collect())
    n = len(values)
    assert {r["p"] for r in got} == {0.05, 0.25, 0.5, 0.75, 0.95}
    for r in got:
        assert r["n"] == n
        lo = sum(1 for v in values if v < r["valor"])
        hi = sum(1 for v in values if v <= r["valor"])
        assert hi > 0 and r["valor"] in values
        # some rank in [lo, hi) of the returned value lies within 0.01 n of p n
        target = r["p"] * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_approx_column_profile_within_five_percent(spark, mid_dir):
    from fleetlake.plans import profiling

    exact = {r["columna"]: r for r in profiling.column_profile(spark, mid_dir).collect()}
    approx = {r["columna"]: r for r in profiling.column_profile_approx(spark, mid_dir).collect()}
    assert set(exact) == set(approx)
    for name, a in approx.items():
        e = exact[name]
        assert (a["no_nulos"], a["nulos"], a["pct_nulos"]) == (e["no_nulos"], e["nulos"], e["pct_nulos"])
        assert abs(a["distintos"] - e["distintos"]) <= 0.05 * e["distintos"]


def test_traffic_light_follows_goal_and_margin(spark):
    from fleetlake.functions.columns import traffic_light

    row = spark.createDataFrame([(86.0, 80.0, 70.0, 10.0, 10.9, 12.0)], "a double, b double, c double, d double, e double, f double")
    lights = [traffic_light(c, 85.0, True) for c in "abc"] + [traffic_light(c, 10.0, False) for c in "def"]
    assert list(row.select(*lights).first()) == ["VERDE", "AMARILLO", "ROJO"] * 2
