"""Mixing sources to target weights by Sainte-Lague apportionment of equal blocks of words."""

from __future__ import annotations

import heapq
import math
import re
from collections.abc import Callable
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.llm.common import WORD, cut_lineage, row_key, word_count

BLOCK_WORDS = 32
MAX_REPEATS = 3
# A source is dealt over shards of about this many documents, up to a fixed number.
SHARD_DOCUMENTS = 4096
MAX_SHARDS = 4096

_WORDS = re.compile(WORD)


def cycled_weights(sources: list[str | None]) -> dict[str | None, float]:
    """Weights 1, 2, 3, repeating, over the sources in code point order with null last."""
    ordered = sorted(sources, key=lambda s: (s is None, s or ""))
    return {source: 1.0 + i % 3 for i, source in enumerate(ordered)}


def capped_targets(total: float, weights: list[float], limits: list[float]) -> list[float]:
    """Shares of ``total`` by weight; what exceeds a limit is shared again by weight until nothing does."""
    targets = [0.0] * len(weights)
    open_ = set(range(len(weights)))
    left = total
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if unit * weights[i] > limits[i]}
        for i in full or open_:
            targets[i] = limits[i] if full else unit * weights[i]
        if not full:
            break
        left -= sum(limits[i] for i in full)
        open_ -= full
    return targets


def apportion(blocks: int, weights: list[float], limits: list[int]) -> list[int]:
    """Deal ``blocks`` one by one to the highest quotient weight / (2 * held + 1), none above its limit.

    Equal quotients go to the earlier party. A common divisor gives nearly all
    blocks at once; only the last one or two of each party are dealt singly.
    """
    blocks = min(blocks, sum(limits))

    def held_at(divisor: float) -> list[int]:
        return [min(limit, math.floor(weight / divisor + 0.5)) for weight, limit in zip(weights, limits)]

    low, high = 0.0, 4 * sum(weights) + 1
    for _ in range(200):
        middle = (low + high) / 2
        if not low < middle < high:
            break
        low, high = (low, middle) if sum(held_at(middle)) <= blocks else (middle, high)
    held = [max(0, count - 1) for count in held_at(high)]  # one less each, so that equal quotients are dealt below
    queue = [(-weight / (2 * held[i] + 1), i) for i, weight in enumerate(weights) if held[i] < limits[i] and weight > 0]
    heapq.heapify(queue)
    for _ in range(blocks - sum(held)):
        if not queue:
            break
        _, i = heapq.heappop(queue)
        held[i] += 1
        if held[i] < limits[i]:
            heapq.heappush(queue, (-weights[i] / (2 * held[i] + 1), i))
    return held


def mix_sources(documents: DataFrame, weights: Callable[[list[str | None]], dict[str | None, float]] = cycled_weights,
                id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
                seed: int = 7) -> DataFrame:
    """How many words of every document row a mix takes that weighs the sources as asked.

    The mix is as large as the input. Sources get shares by weight, at most
    three times their own size. Blocks of 32 words are apportioned to the
    sources, then to the shards of each source, so quotas are whole blocks. In
    a shard, documents lie end to end in an order drawn by ``seed``; a quota
    takes them whole as often as it can and the rest from the start of that
    order. Reruns take the same words.

    Returns key_id, key_text (see ``row_key``), size, source_size, target and
    taken. Null texts have size 0 and null is a source of its own. Only one
    row per source and shard passes through the Spark driver; sources are as
    many as their weights.
    """
    sized = cut_lineage(documents.select(*row_key(id_column, text_column), F.col(source_column).alias("source"),
                                         word_count(text_column).alias("size")))
    totals = sized.groupBy("source").agg(F.sum("size").alias("words"), F.count("*").alias("documents")).collect()
    weight_of = weights([row["source"] for row in totals])
    totals.sort(key=lambda row: (row["source"] is None, row["source"] or ""))
    words = [row["words"] for row in totals]
    targets = capped_targets(float(sum(words)), [weight_of[row["source"]] for row in totals],
                             [float(MAX_REPEATS * size) for size in words])
    quotas = apportion(round(sum(words) / BLOCK_WORDS), targets,
                       [math.ceil(MAX_REPEATS * size / BLOCK_WORDS) for size in words])

    spark = documents.sparkSession
    plan = spark.createDataFrame(
        [(row["source"], i, min(MAX_SHARDS, math.ceil(row["documents"] / SHARD_DOCUMENTS)), row["words"], targets[i])
         for i, row in enumerate(totals)],
        "source string, source_no int, shards int, source_size long, target double")
    order = F.xxhash64(F.lit(seed), "key_id", "key_text")
    placed = (sized.withColumnRenamed("source", "own_source")
              .join(F.broadcast(plan), F.col("own_source").eqNullSafe(F.col("source")))
              .select("key_id", "key_text", "size", "source_no", "source_size", "target", order.alias("drawn"),
                      F.pmod(F.xxhash64("key_id", "key_text"), "shards").alias("shard")))

    shards: dict[int, list] = {}
    for row in placed.groupBy("source_no", "shard").agg(F.sum("size").alias("words")).collect():
        shards.setdefault(row["source_no"], []).append((row["shard"], row["words"]))
    dealt = []
    for source_no, parts in shards.items():
        parts.sort()
        limits = [math.ceil(MAX_REPEATS * size / BLOCK_WORDS) for _, size in parts]
        held = apportion(quotas[source_no], [float(size) for _, size in parts], limits)
        dealt += [(source_no, shard, size, min(blocks * BLOCK_WORDS, MAX_REPEATS * size))
                  for (shard, size), blocks in zip(parts, held)]
    quota = spark.createDataFrame(dealt, "source_no int, shard long, shard_words long, quota long")

    before = F.sum("size").over(Window.partitionBy("source_no", "shard").orderBy("drawn", "key_id", "key_text")
                                .rowsBetween(Window.unboundedPreceding, -1))
    passes = F.when(F.col("shard_words") > 0, F.expr("quota div shard_words")).otherwise(0)
    rest = F.col("quota") - F.col("passes") * F.col("shard_words")
    return (placed.join(quota, ["source_no", "shard"])
            .withColumn("before", F.coalesce(before, F.lit(0))).withColumn("passes", passes)
            .select("key_id", "key_text", "size", "source_size", "target",
                    (F.col("passes") * F.col("size")
                     + F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("before")))).alias("taken")))


def take_words(documents: DataFrame, text_column: str = "text", taken_column: str = "taken") -> DataFrame:
    """The mixed texts: every row as often as its words are taken, the last time perhaps only its first words.

    ``taken_column`` counts words with repeats and is dropped. Rows of which nothing is taken go.
    """
    names = [name for name in documents.columns if name != taken_column]
    size = word_count(text_column)
    count = F.ceil(F.col(taken_column) / F.greatest(size, F.lit(1))).cast("int")
    copies = documents.where(F.col(taken_column) > 0).select(
        *(F.col(f"`{name}`") for name in documents.columns),
        F.posexplode(F.array_repeat(F.lit(0), count)).alias("_copy", "_unused"))
    left = F.col(taken_column) - F.col("_copy") * size

    @F.arrow_udf("string")
    def opening(texts: pa.Array, counts: pa.Array) -> pa.Array:
        return pa.array([None if text is None else text[:next(islice(_WORDS.finditer(text), count - 1, None)).end()]
                         for text, count in zip(texts.to_pylist(), counts.to_pylist())], pa.string())

    # Only texts that are cut go to Python.
    cut = F.when(left < size, F.col(text_column))
    text = F.coalesce(opening(cut, left), F.col(text_column))
    return copies.select(*(text.alias(name) if name == text_column else F.col(f"`{name}`") for name in names))
