"""Removing passages that repeat anywhere in the corpus, by refining buckets of byte strings.

The repeated strings of a fixed length are those that share a suffix-array
bucket at that depth. Buckets start as groups of equal 8-byte grams. Joining
the bucket of a position with the bucket of a later offset gives the bucket of
a string twice as long, and each result serves for the next doubling. What
Spark compares are buckets of whole cells of neighbouring strings, and only
cells that are neither settled as repeated nor as unique are refined further.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.common import cut_lineage, store, text_bytes

GRAM = 16
# Strings per cell at each step of the refinement; every step divides the one before.
FIRST_CELL, CELLS = 192, (96, 12, 1)
# Start positions of a long text that are worked on at once; short texts are packed together up to PACK bytes.
CHUNK, PACK = 1 << 20, 1 << 16
MOST_COMMON = 1000

_A, _B, _C = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93))


def _refine(bucket: np.ndarray, later: np.ndarray) -> np.ndarray:
    """Identifiers of the buckets that split ``bucket`` by the bucket at a later offset."""
    joined = bucket * _A + (later ^ (later >> np.uint64(31))) * _B
    joined ^= joined >> np.uint64(29)
    joined *= _C
    return joined ^ (joined >> np.uint64(32))


def _refined_buckets(data: np.ndarray, most: int) -> dict[int, np.ndarray]:
    """The bucket of every position for string lengths 8, 16, ... up to ``most``."""
    grams = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(data, 8)).view("<u8").ravel()
    buckets = {8: grams}
    length = 8
    while 2 * length <= min(most, len(data)):
        grams = _refine(grams[:-length], grams[length:])
        length *= 2
        buckets[length] = grams
    return buckets


def _bucket_of(buckets: dict[int, np.ndarray], starts: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Buckets of strings of any lengths, from the two longest known parts that cover them."""
    out = np.zeros(len(starts), np.uint64)
    for half in buckets:
        own = (length >= half) & (length < 2 * half)
        if own.any():
            first = starts[own]
            out[own] = _refine(buckets[half][first], buckets[half][first + length[own] - half] + length[own].astype(np.uint64))
    return out


def _cells(text: np.ndarray, borders: np.ndarray, opened: np.ndarray, cell: int,
           length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(core, hull, first, last) of the cells that the strings starting at ``opened`` fall into.

    ``text`` may hold several texts end to end, which begin and end at
    ``borders``; no string in ``opened`` crosses one.

    Every string belongs to its anchor, the leftmost of its grams with the
    smallest bucket, so equal strings have equal anchors wherever they stand.
    Strings of one anchor are put into cells by their distance from it. The
    core is the bucket of the bytes that all strings of a cell share, the hull
    that of all bytes they touch (0 where the text begins or ends before).
    """
    reach = length - GRAM
    last_start = len(text) - length
    for base in range(0, last_start + 1, CHUNK):
        # Enough on both sides to see a whole cell and its hull; a cell counts where it begins.
        left = max(0, base - 2 * length)
        right = min(len(text), base + CHUNK + 4 * length)
        starts = opened[np.searchsorted(opened, max(0, base - length)):np.searchsorted(opened, base + CHUNK + length)] - left
        starts = starts[starts + length <= right - left]
        if not len(starts):
            continue
        buckets = _refined_buckets(text[left:right], 2 * length)
        order = (buckets[GRAM] & np.uint64(0xFFFFFFFFFF000000)) | np.arange(len(buckets[GRAM]), dtype=np.uint64)
        span, window = 1, reach + 1
        while 2 * span <= window:
            order = np.minimum(order[:-span], order[span:])
            span *= 2
        anchors = (np.minimum(order[starts], order[starts + window - span]) & np.uint64(0xFFFFFF)).astype(np.int64)
        near = (anchors - starts) // cell * cell
        begins = np.flatnonzero(np.concatenate([[True], (np.diff(anchors) != 0) | (np.diff(near) != 0)]))
        ends = np.concatenate([begins[1:], [len(starts)]]) - 1
        first, last, anchor, near = starts[begins], starts[ends], anchors[begins], near[begins]
        far = np.minimum(near + cell - 1, reach)
        core = _bucket_of(buckets, anchor - near, length - (far - near))
        own_text = np.searchsorted(borders, first + left, "right")
        whole = (anchor - far + left >= borders[own_text - 1]) & (anchor - near + length + left <= borders[own_text])
        hull = np.zeros(len(core), np.uint64)
        hull[whole] = _bucket_of(buckets, (anchor - far)[whole], (length + far - near)[whole])
        own = (first + left >= base) & (first + left < base + CHUNK)
        yield tuple(part[own] for part in (core.view(np.int64), hull.view(np.int64), first + left, last + left))


def _positions(ranges: list[dict] | None, count: int) -> np.ndarray:
    if ranges is None:
        return np.arange(count)
    marks = np.zeros(count + 1, np.int32)
    np.add.at(marks, [r["first"] for r in ranges], 1)
    np.add.at(marks, [r["last"] + 1 for r in ranges], -1)
    return np.flatnonzero(np.cumsum(marks[:count]) > 0)


def _emit_cells(cell: int, length: int, all_texts: bool) -> Callable:
    names = ["doc", "core", "hull", "first", "last"]

    def pack(docs: list[int], texts: list[np.ndarray], opened: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        borders = np.cumsum([0, *map(len, texts)])
        starts = np.concatenate([at + border for at, border in zip(opened, borders)])
        for core, hull, first, last in _cells(np.concatenate(texts), borders, starts, cell, length):
            place = np.searchsorted(borders, first, "right") - 1
            columns = [np.array(docs)[place], core, hull, first - borders[place], last - borders[place]]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs, texts, opened, size = [], [], [], 0
        for batch in batches:
            ranges = None if all_texts else batch.column("ranges")
            for row, (doc, value) in enumerate(zip(batch.column("doc").to_pylist(), batch.column("text"))):
                text = np.frombuffer(value.as_py(), np.uint8)
                if len(text) < length:
                    continue
                docs.append(doc)
                texts.append(text)
                opened.append(_positions(None if all_texts else ranges[row].as_py(), len(text) - length + 1))
                size += len(text)
                if size >= PACK:
                    yield from pack(docs, texts, opened)
                    docs, texts, opened, size = [], [], [], 0
        if docs:
            yield from pack(docs, texts, opened)

    return emit


def _whole_batches(emit: Callable) -> Callable:
    """Join the small batches of single texts, so that Spark gets few large ones."""

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in emit(batches):
            held.append(batch)
            rows += batch.num_rows
            if rows >= 50_000:
                yield from pa.Table.from_batches(held).combine_chunks().to_batches()
                held, rows = [], 0
        if held:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()

    return joined


def _by_text(rows: DataFrame) -> DataFrame:
    return rows.groupBy("doc").agg(F.collect_set(F.struct("first", "last")).alias("ranges"))


def _in_shared_cores(cells: DataFrame) -> DataFrame:
    """The cells of a stored table whose core occurs more than once.

    A core that holds over one part in MOST_COMMON of all cells is sent to
    every task, so that its cells are not moved to one; there are fewer than
    MOST_COMMON of them, whatever the size of the table.
    """
    shared = store(cells.groupBy("core").count().where("count > 1"), "passage-cores")
    is_common = F.col("count") * MOST_COMMON > cells.count()
    common = F.broadcast(shared.where(is_common).select("core"))
    return cells.join(common, "core", "left_semi").unionByName(
        cells.join(common, "core", "left_anti").join(shared.where(~is_common), "core", "left_semi"))


def find_repeats(documents: DataFrame, length: int = 400, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """(doc, text, ranges) of every document with strings of ``length`` bytes that also start elsewhere.

    ``doc`` is the xxhash64 of id and text, ``text`` the UTF-8 bytes. The
    strings that start from ``first`` to ``last`` of each range repeat in
    another document or elsewhere in the same one; overlapping occurrences
    count. Repeated rows are occurrences like any other and come back
    repeatedly. Null, empty and shorter texts have no such strings.

    Cells of strings are grouped by their core. A core that occurs once
    settles all strings of its cell as unique, a hull that occurs twice
    settles them as repeated. In groups where hulls differ, one cell per hull
    is divided and compared again, down to single strings. Groups are only
    counted, never gathered, so a passage may occur any number of times.
    """
    texts = documents.select(F.xxhash64(id_column, text_column).alias("doc"), text_bytes(text_column).alias("text"))
    columns = "doc long, core long, hull long, first long, last long"
    cells = store(texts.mapInArrow(_whole_batches(_emit_cells(FIRST_CELL, length, True)), columns)
                  .select("doc", "core", F.col("first").cast("int"), F.col("last").cast("int")), "passage-cells")
    candidates = _by_text(_in_shared_cores(cells))
    touched = store(texts.join(candidates, "doc"), "passage-texts")
    opened = touched

    repeated = None
    for cell in CELLS:
        cells = store(opened.mapInArrow(_whole_batches(_emit_cells(cell, length, False)), columns), "passage-cells")
        # A missing hull is told apart by its place, as it never equals another.
        hull = F.when(F.col("hull") == 0, F.xxhash64("doc", "first")).otherwise(F.col("hull"))
        cells = cells.withColumn("hull", hull)
        hulls = cells.groupBy("core", "hull").agg(
            F.count("*").alias("copies"), F.min(F.struct("doc", "first")).alias("witness"))
        # Written first, so that Spark can split a core with very many hulls when it joins them.
        cores = cut_lineage(hulls.groupBy("core").agg(
            F.sum("copies").alias("total"), F.count("*").alias("kinds")).where("total > 1"))
        judged = hulls.join(cores, "core")
        found = store(cells.join(judged, ["core", "hull"]).select(
            "doc", "first", "last", (F.col("copies") > 1).alias("repeats"),
            ((F.col("kinds") > 1) & (F.col("witness") == F.struct("doc", "first"))).alias("open"))
            .where("repeats or open"), "passage-ranges")
        settled = found.where("repeats").select("doc", "first", "last")
        repeated = settled if repeated is None else repeated.union(settled)
        opened = touched.select("doc", "text").join(_by_text(found.where("open")), "doc")
    return touched.select("doc", "text").join(_by_text(repeated), "doc")


def cut_ranges(text: bytes, ranges: list[dict], length: int = 400) -> tuple[bytes, list[tuple[int, int]]]:
    """The bytes outside all strings of ``length`` that start in ``ranges``, and the removed runs."""
    runs: list[list[int]] = []
    for start, end in sorted((r["first"], r["last"] + length) for r in ranges):
        if runs and start <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], end)
        else:
            runs.append([start, end])
    borders = [0, *(border for run in runs for border in run), len(text)]
    kept = b"".join(text[a:b] for a, b in zip(borders[::2], borders[1::2]))
    return kept, [(a, b) for a, b in runs]
