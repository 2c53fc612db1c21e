"""Column expressions shared by the jobs.

Everything here is a built-in Spark expression (no Python UDF), so it runs
inside whole-stage code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlake import config


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros(ts) -> Column:
    return F.unix_micros(col(ts))


def minutes_between(start, end) -> Column:
    """Elapsed minutes from ``start`` to ``end`` as a double (null if either is null)."""
    return (micros(end) - micros(start)) / F.lit(60_000_000.0)


def minutes_1dp(start, end) -> Column:
    """Elapsed minutes rounded half away from zero to one decimal.

    Computed on the exact microsecond difference with integer arithmetic,
    so a value exactly half-way (e.g. 3 s = 0.05 min) always rounds away
    from zero regardless of binary floating-point representation.
    """
    d = micros(end) - micros(start)
    tenths = _long_div(F.abs(d) * 10 + F.lit(30_000_000), 60_000_000)
    return F.signum(d) * tenths / F.lit(10.0)


def _long_div(numerator: Column, denominator: int) -> Column:
    """Exact integer division of a non-negative long column by a positive constant."""
    return (numerator - F.pmod(numerator, F.lit(denominator))) / F.lit(denominator)


def floor_days_between(start, end) -> Column:
    """Whole elapsed days from ``start`` to ``end``, rounded down (negative floors too)."""
    return F.floor((micros(end) - micros(start)) / F.lit(86_400_000_000)).cast("int")


def upper_trim(c) -> Column:
    """Trimmed, upper-cased text; empty text becomes null."""
    v = F.upper(F.trim(col(c)))
    return F.when(v == "", F.lit(None).cast("string")).otherwise(v)


def is_active(c="activo") -> Column:
    """Soft-delete predicate: a null flag counts as active."""
    return F.coalesce(col(c), F.lit(True))


def weekday0(ts) -> Column:
    """Weekday of a UTC timestamp, 0 = Monday .. 6 = Sunday."""
    return F.weekday(col(ts))


def date_key(ts) -> Column:
    """Integer date key ``yyyyMMdd`` of a UTC timestamp."""
    t = col(ts)
    return (F.year(t) * 10000 + F.month(t) * 100 + F.dayofmonth(t)).cast("int")


def day_part(hour) -> Column:
    """Day-part label of an hour 0..23 (half-open bands)."""
    h = col(hour)
    expr = None
    for name, lo, hi in config.DAY_PARTS:
        cond = (h >= lo) & (h < hi)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def day_part_order(part) -> Column:
    """1-based position of a day-part label in the fixed order."""
    p = col(part)
    expr = None
    for i, name in enumerate(config.DAY_PART_NAMES, start=1):
        expr = F.when(p == name, F.lit(i)) if expr is None else expr.when(p == name, F.lit(i))
    return expr


def safe_ratio(num, den) -> Column:
    """``num / den``, null when either side is null or the divisor is 0."""
    n, d = col(num), col(den)
    return F.when(d.isNull() | (d == 0) | n.isNull(), F.lit(None).cast("double")).otherwise(
        n.cast("double") / d.cast("double"))


def traffic_light(value, goal: float | Column, higher_is_better: bool, margin: float = config.KPI_MARGIN) -> Column:
    """VERDE, AMARILLO or ROJO: ``value`` misses ``goal`` not at all, by up to a share ``margin`` of it, or by more."""
    missed = F.lit(goal) - col(value) if higher_is_better else col(value) - F.lit(goal)
    return F.when(missed <= 0, "VERDE").when(missed <= margin * F.lit(goal), "AMARILLO").otherwise("ROJO")


def risk_band(prob) -> Column:
    p = col(prob)
    return (F.when(p >= config.RISK_HIGH, "ALTO").when(p >= config.RISK_MEDIUM, "MEDIO")
            .otherwise("BAJO"))


def bias_corrected_skew(n, g1) -> Column:
    """Adjusted Fisher-Pearson skewness G1 from the population skewness g1."""
    n = col(n).cast("double")
    return F.when(n > 2, col(g1) * F.sqrt(n * (n - 1)) / (n - 2))


def bias_corrected_kurtosis(n, g2) -> Column:
    """Bias-corrected excess kurtosis G2 from the population excess kurtosis g2."""
    n = col(n).cast("double")
    return F.when(n > 3, ((n + 1) * col(g2) + 6) * (n - 1) / ((n - 2) * (n - 3)))
