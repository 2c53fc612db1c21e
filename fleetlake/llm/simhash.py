"""Near-duplicate documents by SimHash fingerprints, found through pigeonhole blocks."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.common import cut_lineage, row_key, text_bytes
from fleetlake.llm.components import connected_components

SEED = 42
# Shingles hashed at once, so that a very long text needs little memory.
CHUNK = 1 << 16
# Blocks with more fingerprints than this are linked without comparing pairs.
PAIRED_BLOCK = 64


def _shingle_hashes(words: list[bytes], size: int) -> Iterator[np.ndarray]:
    if 0 < len(words) < size:
        yield np.array([xxhash.xxh64_intdigest(b" ".join(words), SEED)], np.uint64)
    for start in range(0, len(words) - size + 1, CHUNK):
        part = words[start:start + CHUNK + size - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(size))))
        yield np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), np.uint64)


def _simhash(text: bytes, size: int) -> int:
    ones, total = np.zeros(64, np.int64), 0
    for hashes in _shingle_hashes(text.lower().split(), size):
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
        total += len(hashes)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """The 64-bit SimHash of a text as a long.

    A-Z are lower-cased; shingles are ``shingle_words`` consecutive words
    joined by a blank, repeats included, hashed with XXH64. A bit is set when
    it is set in more than half of the hashes. A text with fewer words is one
    shingle; without words (or null) the fingerprint is 0.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array([_simhash(x.as_py(), shingle_words) for x in texts], pa.int64())

    return simhash(text_bytes(text))


def link_fingerprints(fingerprints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links (a, b) that connect all distinct ``fingerprint`` values at most ``max_bits`` (0 or 2) apart.

    The 64 bits are cut into ``max_bits`` + 2 blocks. Two close fingerprints
    agree in at least two of them, so those sharing two blocks are joined and
    their distance is checked. In a block pair with many members the pairs
    would grow with the square of the group. There, every member is listed
    under itself and its 64 one-bit neighbours instead: two fingerprints are
    within two bits exactly when they share such an entry, an entry has at
    most 65 members, and linking each to the smallest keeps every connection.
    """
    if max_bits not in (0, 2):
        raise ValueError("max_bits must be 0 or 2")
    if max_bits == 0:
        return fingerprints.select(F.col("fingerprint").alias("a"), F.col("fingerprint").alias("b")).limit(0)
    count = max_bits + 2
    width = 64 // count
    part = [F.shiftrightunsigned("fingerprint", width * i).bitwiseAND(F.lit((1 << width) - 1)) for i in range(count)]
    keys = [F.struct(F.lit(n).alias("pair"), part[i].alias("first"), part[j].alias("second"))
            for n, (i, j) in enumerate(combinations(range(count), 2))]
    blocks = fingerprints.select("fingerprint", F.explode(F.array(*keys)).alias("block"))
    sizes = blocks.groupBy("block").agg(F.count("*").alias("members")).where("members > 1")
    shared = cut_lineage(blocks.join(sizes, "block"))

    paired = shared.where(F.col("members") <= PAIRED_BLOCK)
    left = paired.select("block", F.col("fingerprint").alias("a"))
    right = paired.select("block", F.col("fingerprint").alias("b"))
    close = left.join(right, "block").where(
        (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)).select("a", "b")

    crowded = shared.where(F.col("members") > PAIRED_BLOCK).select("fingerprint").distinct()
    flips = [F.col("fingerprint")] + [
        F.col("fingerprint").bitwiseXOR(F.lit((1 << i) - (1 << 64 if i == 63 else 0))) for i in range(64)]
    entries = (crowded.select("fingerprint", F.explode(F.array(*flips)).alias("entry"))
               .groupBy("entry").agg(F.collect_set("fingerprint").alias("near")).where(F.size("near") > 1))
    starred = entries.select(F.array_min("near").alias("a"), F.explode("near").alias("b")).where("a <> b")
    return close.union(starred)


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """One row (key_id, key_text, fingerprint, component_id) per document row.

    ``component_id`` is the smallest id that can be reached over links of
    fingerprints at most ``max_bits`` apart, the row's own id included.
    ``key_id`` and ``key_text`` are the id and a hash of the text. Copies
    share a fingerprint and count once in the search. Null texts are empty
    texts, which link like any other. Rows with a null id take part; their
    component is null only when no member has an id. Repeated rows are kept.
    """
    rows = cut_lineage(documents.select(*row_key(id_column, text_column),
                                        fingerprint(text_column, shingle_words).alias("fingerprint")))
    distinct = cut_lineage(rows.groupBy("fingerprint").agg(F.min("key_id").alias("first_id")))
    labels = connected_components(link_fingerprints(distinct, max_bits)).withColumnRenamed("node", "fingerprint")
    placed = distinct.join(labels, "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    smallest = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = placed.join(smallest, "component").select("fingerprint", "component_id")
    return rows.join(named, "fingerprint").select("key_id", "key_text", "fingerprint", "component_id")
