"""Removing lines that a document shares with an earlier one, by pairwise alignment."""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.common import store

# An aligned block is removed from this many characters on, about ten words.
BLOCK_CHARACTERS = 60
_ODD = 0x9E3779B97F4A7C15


def _rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence of (i, j), sorted by i, in which j rises too: patience sorting."""
    tops: list[int] = []
    ends: list[int] = []
    before: list[int] = []
    for at, (_, j) in enumerate(pairs):
        pile = bisect_left(tops, j)
        before.append(ends[pile - 1] if pile else -1)
        tops[pile:pile + 1] = [j]
        ends[pile:pile + 1] = [at]
    out, at = [], ends[-1] if ends else -1
    while at >= 0:
        out.append(pairs[at])
        at = before[at]
    return out[::-1]


def patience_matches(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Aligned positions (i, j) with a[i] == b[j], by patience diff.

    Common lines at the ends of a range are matched first. Lines that occur
    once on both sides then split the range, and each part is aligned again.
    """
    matches = []
    ranges = [(0, len(a), 0, len(b))]
    while ranges:
        i, i_end, j, j_end = ranges.pop()
        while i < i_end and j < j_end and a[i] == b[j]:
            matches.append((i, j))
            i, j = i + 1, j + 1
        while i < i_end and j < j_end and a[i_end - 1] == b[j_end - 1]:
            i_end, j_end = i_end - 1, j_end - 1
            matches.append((i_end, j_end))
        if i == i_end or j == j_end:
            continue
        in_a, in_b = Counter(a[i:i_end]), Counter(b[j:j_end])
        place = {line: at for at, line in enumerate(b[j:j_end], j) if in_b[line] == 1}
        anchors = _rising([(at, place[line]) for at, line in enumerate(a[i:i_end], i)
                           if in_a[line] == 1 and line in place])
        for (i0, j0), (i1, j1) in zip([(i, j), *anchors], [*anchors, (i_end, j_end)]) if anchors else ():
            ranges.append((i0, i1, j0, j1))
        # Each anchor begins the range after it, where it is matched as a common first line.
    return sorted(matches)


def shortest_runs(lines: np.ndarray, sizes: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(key, start, end) of the shortest runs of ``least`` characters that begin or end at each line.

    Equal runs have equal keys in all documents. Two documents share a block of
    at least this size exactly where they share such runs, as every line of the
    block lies in one of its shortest runs.
    """
    count, least = len(lines), max(least, 1)
    reach = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    ends = np.searchsorted(reach, reach[:-1] + least)
    starts = np.searchsorted(reach, reach[1:] - least, "right") - 1
    onward, back = np.flatnonzero(ends <= count), np.flatnonzero(starts >= 0)
    first, end = np.concatenate([onward, starts[back]]), np.concatenate([ends[onward], back + 1])
    # The hash of a run is a polynomial in an odd number modulo 2^64, whose powers can be divided out again.
    power = np.cumprod(np.full(count, _ODD, np.uint64))
    inverse = np.cumprod(np.full(count, pow(_ODD, -1, 1 << 64), np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(lines.astype(np.int64).view(np.uint64) * power)])
    return ((sums[end] - sums[first]) * inverse[first]).view(np.int64), first, end


def common_blocks(earlier: list[int], later: list[int], earlier_sizes: list[int], sizes: list[int],
                  least: int = BLOCK_CHARACTERS) -> list[int]:
    """Positions in ``later`` inside blocks of at least ``least`` characters that ``earlier`` has too.

    ``sizes`` are the lengths of the lines. The documents are aligned in order
    first; where lines of the earlier one are left over, because they are
    repeated or moved, their blocks are looked up anywhere in it.
    """
    removed: set[int] = set()
    block: list[int] = []
    last = (-2, -2)
    for i, j in [*patience_matches(earlier, later), (-9, -9)]:
        if (i, j) != (last[0] + 1, last[1] + 1):
            if sum(sizes[at] for at in block) >= least:
                removed.update(block)
            block = []
        block.append(j)
        last = (i, j)
    known = set(earlier)
    if any(line in known and at not in removed for at, line in enumerate(later)):
        keys, starts, ends = shortest_runs(np.array(later), np.array(sizes), least)
        found = np.isin(keys, shortest_runs(np.array(earlier), np.array(earlier_sizes), least)[0])
        for start, end in set(zip(starts[found].tolist(), ends[found].tolist())):
            removed.update(range(start, end))
    return sorted(removed)


def find_copied_lines(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      least_characters: int = BLOCK_CHARACTERS) -> DataFrame:
    """(doc, removed) for every document with lines to remove: ``removed`` are line numbers from 0.

    ``doc`` is a struct of id and text hash, ordered by id with null last. For
    each shortest run of lines that has ``least_characters`` and stands in
    several documents, a document is compared with the first holder. So every
    block that is long enough leads to an earlier document that has it, however
    common its single lines are, yet a block in many documents gives only one
    pair for each. The two documents are aligned by patience diff; common
    blocks of at least ``least_characters`` are removed from the later one,
    also where they are repeated or stand in another order. The first holder of
    a block never loses it. Repeated rows are one document; runs that begin or
    end with a line without a word never lead to a pair. Null and empty texts
    have no lines.
    """
    doc = F.struct(F.col(id_column).isNull().alias("last"), F.col(id_column).alias("id"),
                   F.xxhash64(text_column).alias("text_hash"))
    lines = F.split(F.col(text_column), "\n")
    # A line without a word has size 0.
    listed = store(documents.where(F.length(text_column) > 0).select(
        doc.alias("doc"), F.transform(lines, lambda x: F.xxhash64(x)).alias("lines"),
        F.transform(lines, lambda x: F.length(F.trim(x))).alias("sizes")), "document-lines")

    @F.arrow_udf("array<bigint>")
    def runs(lines: pa.Array, sizes: pa.Array) -> pa.Array:
        found = []
        for row in zip(lines, sizes):
            line, size = (part.values.to_numpy(zero_copy_only=False) for part in row)
            keys, start, end = shortest_runs(line, size, least_characters)
            found.append(np.unique(keys[(size[start] > 0) & (size[end - 1] > 0)]))
        return pa.array(found, pa.list_(pa.int64()))

    held = listed.select("doc", F.explode(runs("lines", "sizes")).alias("run"))
    shared = held.groupBy("run").agg(F.count("*").alias("holders"), F.min("doc").alias("first")).where("holders > 1")
    pairs = held.join(shared, "run").where("doc <> first").select("doc", "first").distinct()

    @F.arrow_udf("array<int>")
    def align(earlier: pa.Array, later: pa.Array, earlier_sizes: pa.Array, sizes: pa.Array) -> pa.Array:
        return pa.array([common_blocks(*(part.as_py() for part in row), least_characters)
                         for row in zip(earlier, later, earlier_sizes, sizes)], pa.list_(pa.int32()))

    earlier = listed.dropDuplicates(["doc"]).select(F.col("doc").alias("first"), F.col("lines").alias("earlier"),
                                                    F.col("sizes").alias("earlier_sizes"))
    aligned = (pairs.join(earlier, "first").join(listed.dropDuplicates(["doc"]), "doc")
               .select("doc", align("earlier", "lines", "earlier_sizes", "sizes").alias("removed")).where(F.size("removed") > 0))
    return aligned.groupBy("doc").agg(F.array_distinct(F.flatten(F.collect_list("removed"))).alias("removed"))


def remove_copied_lines(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                        least_characters: int = BLOCK_CHARACTERS) -> DataFrame:
    """``documents`` with the lines of ``find_copied_lines`` taken out of their texts, all columns and rows kept."""
    found = find_copied_lines(documents, id_column, text_column, least_characters).select(
        F.col("doc.id").alias("_copied_id"), F.col("doc.text_hash").alias("_copied_hash"), "removed")

    @F.arrow_udf("string")
    def without(texts: pa.Array, removed: pa.Array) -> pa.Array:
        out = []
        for text, numbers in zip(texts, removed):
            gone = set(numbers.as_py() or ())
            text = text.as_py()
            out.append("\n".join(x for i, x in enumerate(text.split("\n")) if i not in gone) if gone else text)
        return pa.array(out, pa.string())

    joined = documents.join(found.withColumnRenamed("removed", "_copied_lines"),
                            F.col(id_column).eqNullSafe(F.col("_copied_id"))
                            & (F.xxhash64(text_column) == F.col("_copied_hash")), "left")
    return joined.select(*(without(text_column, "_copied_lines").alias(name) if name == text_column
                           else F.col(f"`{name}`") for name in documents.columns))
