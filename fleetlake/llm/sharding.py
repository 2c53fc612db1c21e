"""Placing rows into shards of near equal size by histogram sort.

Rows have an order. Shards are consecutive parts of it, and only their borders
are searched: every round counts, over all partitions, how much lies below a
set of candidate borders, and places the next candidates inside the one gap
that must hold the border. Rows move once, when all borders are known.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from fleetlake.llm.common import store

# Candidates that a gap gets for every border searched in it.
CANDIDATES = 16
# Rows that are numbered together in one task.
RANGE_ROWS = 250_000

# A row's position is one number of 128 bits: its order key, then the number of the row.
_SIGN = 1 << 63


@dataclass
class _Gap:
    """What lies between two neighbouring candidates: its size, its rows and the positions they span."""
    size: int
    rows: int
    low: int
    high: int


@dataclass
class _Border:
    """A border to find: ``target`` of the measure lies below it, give or take ``tolerance``."""
    measure: str
    target: float
    tolerance: float
    position: int | None = None


def _gap_of(candidates: list[int]) -> Column:
    """Number of candidates at or below a row's position."""
    packed = np.frombuffer(b"".join(c.to_bytes(16, "big") for c in candidates), "S16")

    @F.arrow_udf("int")
    def gap(keys: pa.Array, numbers: pa.Array) -> pa.Array:
        parts = np.empty((len(keys), 2), ">u8")
        parts[:, 0] = keys.to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64) ^ np.uint64(_SIGN)
        parts[:, 1] = numbers.to_numpy(zero_copy_only=False)
        return pa.array(np.searchsorted(packed, parts.view("S16").ravel(), "right").astype(np.int32))

    return gap("key", "number")


def _count_gaps(table: DataFrame, candidates: list[int]) -> list[_Gap]:
    gap = _gap_of(candidates) if candidates else F.lit(0)
    counted = table.select(gap.alias("gap"), "size", "key", "number").groupBy("gap").agg(
        F.sum("size").alias("size"), F.count("*").alias("rows"), F.min("key").alias("low"), F.max("key").alias("high"),
        F.min("number").alias("first"), F.max("number").alias("last"))
    gaps = [_Gap(0, 0, 0, 0) for _ in range(len(candidates) + 1)]
    for row in counted.collect():
        one_key = row["low"] == row["high"]
        gaps[row["gap"]] = _Gap(row["size"], row["rows"],
                                (row["low"] + _SIGN << 64) + (row["first"] if one_key else 0),
                                (row["high"] + _SIGN << 64) + (row["last"] + 1 if one_key else _SIGN))
    return gaps


def _find_borders(table: DataFrame, gaps: list[_Gap], borders: list[_Border]) -> None:
    """Set the position of every border. ``gaps`` is the count without any candidate."""
    while True:
        below = {measure: [0, *accumulate(getattr(gap, measure) for gap in gaps)] for measure in ("size", "rows")}
        searched: dict[int, int] = {}
        for border in borders:
            if border.position is not None:
                continue
            ends = below[border.measure]
            # The first gap that reaches the target; it cannot be empty.
            at = max(bisect_left(ends, border.target) - 1, 0)
            gap = gaps[at]
            if gap.rows <= 1 or ends[at + 1] - ends[at] <= border.tolerance:
                lower = border.target - ends[at] < ends[at + 1] - border.target
                border.position = gap.low if lower else gap.high
            else:
                searched[at] = searched.get(at, 0) + 1
        if not searched:
            return
        candidates = set()
        for at, found in searched.items():
            low, high = gaps[at].low, gaps[at].high
            steps = CANDIDATES * (found + 1)
            candidates.update(low + (high - low) * step // steps for step in range(steps + 1))
        gaps = _count_gaps(table, sorted(candidates))


def place_in_shards(rows: DataFrame, size: Column, order: Column, shards: int = 16,
                    tolerance: float = 0.001) -> DataFrame:
    """All rows with their ``shard`` (0 to shards - 1) and their ``slot`` in it, counted from 0 without gaps.

    ``order`` is a number to sort by; shards are consecutive parts of that
    order with near equal sums of ``size``. A hash as order gives shuffled
    shards. A border is off by at most half of ``tolerance`` times a shard's
    size, or half of the row that it falls on. Equal rows and equal order keys
    are told apart by their place in the input, so a key that holds many rows
    is divided like any other.

    A null size counts as 0, a null order comes first. An empty table gives an
    empty one. Columns of the input called shard or slot are replaced. With
    fewer rows than shards some shards stay empty. Only counts pass through
    the Spark driver: a few for every shard and every 250,000 rows.
    """
    kept = [F.col(f"`{name}`") for name in rows.columns if name not in ("shard", "slot")]
    table = store(rows.select(F.struct(*kept).alias("row"), F.coalesce(size.cast("long"), F.lit(0)).alias("size"),
                              F.coalesce(order.cast("long"), F.lit(-_SIGN)).alias("key"),
                              F.monotonically_increasing_id().alias("number")), "sharding")
    whole = _count_gaps(table, [])
    share, ranges = whole[0].size / shards, math.ceil(whole[0].rows / RANGE_ROWS)
    between_shards = [_Border("size", share * i, share * tolerance) for i in range(1, shards)]
    # Further borders, by rows, keep the numbering of large shards in small tasks.
    between_ranges = [_Border("rows", whole[0].rows * i / ranges, RANGE_ROWS / 4) for i in range(1, ranges)]
    if whole[0].rows:
        _find_borders(table, whole, between_shards + between_ranges)

    shard_starts = sorted(border.position or 0 for border in between_shards)
    cuts = sorted({border.position or 0 for border in between_shards + between_ranges})
    placed, filled = [], {}
    for part, gap in enumerate(_count_gaps(table, cuts)):
        shard = bisect_right(shard_starts, cuts[part - 1]) if part else 0
        placed.append((part, shard, filled.get(shard, 0)))
        filled[shard] = filled.get(shard, 0) + gap.rows
    starts = rows.sparkSession.createDataFrame(placed, "part int, shard int, start long")

    number = F.row_number().over(Window.partitionBy("part").orderBy("key", "number"))
    part = _gap_of(cuts) if cuts else F.lit(0)
    return (table.select("row", "key", "number", part.alias("part")).withColumn("nth", number)
            .join(F.broadcast(starts), "part")
            .select("row.*", "shard", (F.col("start") + F.col("nth") - 1).alias("slot")))


def write_shards(placed: DataFrame, path: str) -> None:
    """Write placed rows as one folder for each shard; every file is in order of the slots."""
    placed.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
