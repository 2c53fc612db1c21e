"""Approximate nearest neighbours by cross-polytope hashing with multiprobe tables."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.llm.common import cut_lineage

TABLES = 8
PROBES = 16
# Vectors of one bucket that a task compares at once; larger buckets are split.
PART_VECTORS = 20_000
# Queries that a task compares with one block of all vectors.
PART_QUERIES = 1_000


def _hadamard(rows: np.ndarray) -> np.ndarray:
    """The fast Walsh-Hadamard transform of every row, scaled to keep lengths."""
    count, size = rows.shape
    step = 1
    while step < size:
        pairs = rows.reshape(count, -1, 2, step)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(count, size)
        step *= 2
    return rows / math.sqrt(size)


def _rotations(vectors: np.ndarray, tables: int, seed: int):
    """Each table's pseudo-rotation: three rounds of random signs and a Hadamard transform."""
    size = 1 << max(1, (vectors.shape[1] - 1).bit_length())
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    padded = np.zeros((len(unit), size))
    padded[:, :vectors.shape[1]] = unit
    signs = np.random.default_rng(seed).choice([-1.0, 1.0], (tables, 3, size))
    for table in range(tables):
        rotated = padded
        for sign in signs[table]:
            rotated = _hadamard(rotated * sign)
        yield table * 2 * size, np.concatenate([rotated, -rotated], axis=1)


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def buckets(vector: Column | str, tables: int = TABLES, probes: int = 1, seed: int = 11) -> Column:
    """The buckets of a vector in all tables: per table the ``probes`` nearest signed axes after its rotation."""

    @F.arrow_udf("array<int>")
    def nearest_axes(vectors: pa.Array) -> pa.Array:
        if not len(vectors):
            return pa.array([], pa.list_(pa.int32()))
        found = []
        for first, closeness in _rotations(_matrix(vectors), tables, seed):
            axes = np.argpartition(-closeness, probes - 1, axis=1)[:, :probes]
            found.append(first + axes)
        codes = np.concatenate(found, axis=1).astype(np.int32)
        ends = np.arange(0, codes.size + 1, codes.shape[1], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(codes.ravel()))

    return nearest_axes(vector)


def _compare(keep: int):
    """For one part of a bucket: the ``keep`` nearest of its vectors to every query that probes it."""

    def nearest(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = []
        if queries.num_rows and vectors.num_rows:
            ids = vectors["vec_id"].to_numpy()
            rows = _matrix(vectors["vector"])
            for query, wanted in zip(queries["query_id"].to_pylist(), _matrix(queries["wanted"])):
                distance = np.sqrt(np.square(rows - wanted).sum(axis=1))
                best = np.lexsort((ids, distance))[:keep]
                found.append((np.full(len(best), query), ids[best], distance[best]))
        columns = [np.concatenate(part) for part in zip(*found)] or [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]
        return pa.table({"query_id": columns[0], "vec_id": columns[1], "score": columns[2]})

    return nearest


def _search_all(queries: DataFrame, vectors: DataFrame, keep: int) -> DataFrame:
    """The ``keep`` nearest of each block of vectors to every query: all are compared, block by block."""
    query_blocks = math.ceil(queries.count() / PART_QUERIES)
    vector_blocks = math.ceil(vectors.count() / PART_VECTORS)
    every = [F.explode(F.sequence(F.lit(0), F.lit(count - 1))) for count in (query_blocks, vector_blocks)]
    asking = queries.select(F.pmod(F.xxhash64("query_id"), F.lit(query_blocks)).cast("int").alias("asking"),
                            every[1].alias("asked"), "query_id", "wanted")
    stored = vectors.select(every[0].alias("block"), "vec_id", "vector",
                            F.pmod(F.xxhash64("vec_id"), F.lit(vector_blocks)).cast("int").alias("part"))
    return (asking.groupBy("asking", "asked").cogroup(stored.groupBy("block", "part"))
            .applyInArrow(_compare(keep), "query_id long, vec_id long, score double"))


def nearest_neighbours(vectors: DataFrame, is_query: Column, neighbours: int = 10, id_column: str = "vec_id",
                       vector_column: str = "embedding", tables: int = TABLES, probes: int = PROBES) -> DataFrame:
    """(query_id, rank, vec_id, score): the nearest other rows found for each query row, by Euclidean distance.

    Every vector is stored in one bucket per table, the signed axis closest to
    its rotated unit vector; a query looks into the ``probes`` closest buckets
    of each table. All vectors met there are compared exactly, in double
    precision; equal distances rank by smaller id. More tables or probes find
    more of the true neighbours at more cost. A query that meets too few
    vectors is compared with all of them, so only a table with fewer other
    rows gives it fewer than ``neighbours``.

    Copies of a vector are hashed once: only the smallest ids of a copy group
    can rank, and queries with the same vector share one search. Null and zero
    vectors, vectors with null or non-finite components, of another length
    than most, or without an id take no part. Repeated rows (same id, same
    vector) count once.
    """
    wanted = Window.partitionBy("vector").orderBy("vec_id")
    typed = vectors.select(F.col(id_column).cast("long").alias("vec_id"), is_query.alias("is_query"),
                           F.col(vector_column).cast("array<double>").alias("vector"))
    # Adding 0 makes negative zeros positive, so that equal vectors are equal keys.
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))) & ~F.isnan(x))
    usable = typed.where(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0)).withColumn(
        "vector", F.transform("vector", lambda x: x + F.lit(0.0)))
    length = usable.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    usable = usable.where(F.size("vector") == (length["n"] if length else 0))

    distinct = usable.dropDuplicates(["vec_id", "vector"])
    candidates = distinct.withColumn("place", F.row_number().over(wanted)).where(F.col("place") <= neighbours + 1)
    stored = cut_lineage(candidates.select("vec_id", "vector", F.explode(buckets("vector", tables)).alias("bucket")))
    asked = distinct.where("is_query").select("vec_id", "vector")
    searches = asked.groupBy("vector").agg(F.min("vec_id").alias("query_id"))
    probing = searches.select("query_id", F.col("vector").alias("wanted"),
                              F.explode(buckets("vector", tables, probes)).alias("probed"))

    # One row per bucket: tables x axes in all, whatever the number of vectors.
    parts = F.broadcast(stored.groupBy("bucket").agg(F.ceil(F.count("*") / PART_VECTORS).cast("int").alias("parts")))
    stored = stored.join(parts, "bucket").withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts").cast("int"))
    probing = probing.join(parts, F.col("probed") == F.col("bucket")).select(
        "probed", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("probed_part"), "query_id", "wanted")
    met = (probing.groupBy("probed", "probed_part")
           .cogroup(stored.select("bucket", "part", "vec_id", "vector").groupBy("bucket", "part"))
           .applyInArrow(_compare(neighbours + 1), "query_id long, vec_id long, score double"))
    found = cut_lineage(met.groupBy("query_id", "vec_id").agg(F.min("score").alias("score")))

    # A query may have met itself, so it needs one more.
    enough = found.groupBy("query_id").count().where(F.col("count") > neighbours)
    lacking = cut_lineage(searches.join(enough, "query_id", "left_anti").select("query_id", F.col("vector").alias("wanted")))
    if not lacking.isEmpty():
        everywhere = _search_all(lacking, candidates.select("vec_id", "vector"), neighbours + 1)
        found = found.join(lacking, "query_id", "left_anti").unionByName(everywhere)

    shared = asked.join(searches, "vector").select(F.col("vec_id").alias("own_id"), "query_id")
    near = Window.partitionBy("query_id").orderBy("score", "vec_id")
    best = found.withColumn("rank", F.row_number().over(near)).where(F.col("rank") <= neighbours + 1).drop("rank")
    return (shared.join(best, "query_id").where("own_id <> vec_id")
            .select(F.col("own_id").alias("query_id"), "vec_id", "score")
            .withColumn("rank", F.row_number().over(near)).where(F.col("rank") <= neighbours)
            .select("query_id", "rank", "vec_id", "score"))
