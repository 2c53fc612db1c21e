"""Ranked lexical search by pipelined term partitioning.

The terms of a block of items belong to a few owners. Bundles, one for each
item and stretch of documents, carry the scores found so far from owner to
owner; every owner adds what its terms contribute, and the last one selects.
Rare terms have the first owners, so bundles stay sparse until the end.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.llm.common import store, text_bytes

OWNERS = 4
# Item terms that are searched for in one pass over the documents; this bounds what tasks and driver hold.
BLOCK_TERMS = 500_000
# Scores that one task holds at once: items of a block times documents of a stretch.
TASK_SCORES = 1 << 22

# Terms are runs of ASCII letters, digits and characters beyond ASCII: all other bytes become blanks.
_TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
_BUNDLE = "stretch long, item int, places array<int>, scores array<long>"
_POSTING_TYPE = pa.schema([("number", pa.int64()), ("doc_id", pa.int64()), ("length", pa.int64()),
                           ("terms", pa.list_(pa.int32())), ("counts", pa.list_(pa.int64()))])
_POSTINGS = "number long, doc_id long, length long, terms array<int>, counts array<long>"


def split_terms(text: bytes) -> list[bytes]:
    """The terms of a text in order, A-Z in lower case."""
    return text.translate(_TERM_BYTES).split()


def term_weight(documents: int, holders: int) -> int:
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holders + 1)))


def _flat(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All entries of a list column, and the row of each."""
    joined = lists.combine_chunks()
    joined = joined.chunk(0) if isinstance(joined, pa.ChunkedArray) else joined
    lengths = joined.value_lengths().to_numpy(zero_copy_only=False)
    return joined.flatten().to_numpy(zero_copy_only=False), np.repeat(np.arange(len(lengths)), lengths)


def _find_postings(documents: DataFrame, terms: list[bytes]) -> DataFrame:
    """Every document's length in terms, and how often it holds the given ones."""
    known = {term: number for number, term in enumerate(terms)}

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, found, counts = [], [], []
            for text in batch["text"]:
                words = split_terms(text.as_py())
                held = [(known[word], count) for word, count in Counter(words).items() if word in known]
                lengths.append(len(words))
                found.append([term for term, _ in held])
                counts.append([count for _, count in held])
            yield pa.RecordBatch.from_arrays(
                [batch["number"], batch["doc_id"], pa.array(lengths, pa.int64()), pa.array(found, pa.list_(pa.int32())),
                 pa.array(counts, pa.list_(pa.int64()))], schema=_POSTING_TYPE)

    return store(documents.mapInArrow(search, _POSTINGS), "search-postings")


class _Owners:
    """Who owns the terms of a block, what they weigh and which items ask for them."""

    def __init__(self, asked: list[tuple[int, int]], holders: dict[int, int], terms: int, documents: int, words: int):
        self.documents, self.words = documents, words
        held = np.array([holders.get(term, 0) for term in range(terms)], np.int64)
        self.weights = np.array([term_weight(documents, int(count)) for count in held], np.int64)
        pairs = np.array(sorted((term, item) for item, term in asked), np.int64).reshape(-1, 2)
        self.items = pairs[:, 1]
        self.starts = np.searchsorted(pairs[:, 0], np.arange(terms + 1))
        # Owners get equal shares of the contributions, the rarest terms first.
        order = np.argsort(held, kind="stable")
        work = np.cumsum((held * np.diff(self.starts))[order])
        self.owner = np.zeros(terms, np.int8)
        self.owner[order] = np.minimum((work - 1) * OWNERS // max(int(work[-1]), 1), OWNERS - 1) if terms else 0

    def contributions(self, table: pa.Table, owner: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(row, item, contribution) for every term of ``owner`` that a document holds and an item asks for."""
        terms, rows = _flat(table["terms"])
        counts, _ = _flat(table["counts"])
        mine = self.owner[terms] == owner
        terms, rows, counts = terms[mine], rows[mine], counts[mine]
        length = table["length"].to_numpy()[rows]
        damping = 50 + 50 * length * self.documents // self.words
        value = self.weights[terms] * (1_000_000_000 * counts // (1000 * counts + 20 * damping))
        asking = self.starts[terms + 1] - self.starts[terms]
        ends = np.cumsum(asking)
        entry = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.starts[terms] - ends + asking, asking)
        return np.repeat(rows, asking), self.items[entry], np.repeat(value, asking)


def _search_block(postings: DataFrame, owners: _Owners, items: int, top: int) -> DataFrame:
    """(item, doc_id, score) of the best documents of every stretch."""
    spark = postings.sparkSession
    # Numbers count on within a partition, so a stretch is a run of neighbouring rows.
    bits = max(0, (TASK_SCORES // max(items, 1)).bit_length() - 1)
    width = 1 << min(bits, 14)
    stretch = F.floor(F.col("number") / width)

    def add(bundles: pa.Table, documents: pa.Table, owner: int) -> np.ndarray:
        scores = np.zeros((items, width), np.int64)
        if bundles.num_rows:
            places, rows = _flat(bundles["places"])
            values, _ = _flat(bundles["scores"])
            scores[bundles["item"].to_numpy()[rows], places] = values
        if documents.num_rows:
            rows, asked, values = owners.contributions(documents, owner)
            np.add.at(scores, (asked, documents["number"].to_numpy()[rows] % width), values)
        return scores

    def pass_on(owner: int):
        def extend(bundles: pa.Table, documents: pa.Table) -> pa.Table:
            scores = add(bundles, documents, owner)
            item, place = np.nonzero(scores)
            held = np.flatnonzero(np.bincount(item, minlength=items))
            borders = pa.array(np.append(np.searchsorted(item, held), len(item)).astype(np.int32))
            number = (bundles["stretch"] if bundles.num_rows else documents["stretch"])[0].as_py()
            return pa.table({"stretch": pa.array([number] * len(held), pa.int64()), "item": pa.array(held.astype(np.int32)),
                             "places": pa.ListArray.from_arrays(borders, pa.array(place.astype(np.int32))),
                             "scores": pa.ListArray.from_arrays(borders, pa.array(scores[item, place]))})
        return extend

    def select(bundles: pa.Table, documents: pa.Table) -> pa.Table:
        scores = add(bundles, documents, OWNERS - 1)
        # Places in order of doc_id, null last, so that a stable sort settles ties.
        ids = documents["doc_id"].combine_chunks()
        order = pa.compute.sort_indices(ids, null_placement="at_end").to_numpy()
        scores = scores[:, documents["number"].to_numpy()[order] % width]
        best = np.argsort(-scores, axis=1, kind="stable")[:, :top]
        item, rank = np.nonzero(np.take_along_axis(scores, best, axis=1))
        chosen = best[item, rank]
        return pa.table({"item": pa.array(item.astype(np.int32)), "doc_id": ids.take(pa.array(order[chosen])),
                         "score": pa.array(scores[item, chosen])})

    def owned_by(owner: int) -> DataFrame:
        """The documents that hold a term of this owner, with the owner's terms alone."""
        def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                terms, rows = _flat(pa.chunked_array([batch["terms"]]))
                counts, _ = _flat(pa.chunked_array([batch["counts"]]))
                mine = owners.owner[terms] == owner
                borders = np.append(0, np.cumsum(np.bincount(rows[mine], minlength=batch.num_rows))).astype(np.int32)
                lists = [pa.ListArray.from_arrays(pa.array(borders), pa.array(values[mine])) for values in (terms, counts)]
                picked = pa.RecordBatch.from_arrays([batch["number"], batch["doc_id"], batch["length"], *lists],
                                                    schema=_POSTING_TYPE)
                # The last owner also says which document is at which place.
                yield picked if owner == OWNERS - 1 else picked.filter(pa.array(np.diff(borders) > 0))

        return postings.mapInArrow(pick, _POSTINGS).withColumn("stretch", stretch)

    bundles = spark.createDataFrame([], _BUNDLE)
    for owner in range(OWNERS - 1):
        bundles = bundles.groupBy("stretch").cogroup(owned_by(owner).groupBy("stretch")).applyInArrow(
            pass_on(owner), _BUNDLE)
    return bundles.groupBy("stretch").cogroup(owned_by(OWNERS - 1).groupBy("stretch")).applyInArrow(
        select, "item int, doc_id long, score long")


def search_documents(documents: DataFrame, items: DataFrame, top: int = 50, id_column: str = "doc_id",
                     text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """The ``top`` best documents for every item: item_id, rank from 1, doc_id and score, all exact.

    A document gets, for every distinct term it shares with an item, the term's
    weight times a share that grows with its occurrences and falls with the
    document's length; all of it in whole numbers. Equal scores are ranked by
    doc_id, null last. Documents that share no term of a weight above 0 are not
    returned, so an item may have fewer rows, or none. Null texts have no
    terms. Repeated documents are ranked one by one, and so are items that share
    an id: the same rows appear for each. Other columns are not read.

    Items are searched in blocks of about 500,000 terms, each with one pass over
    the documents; a block's terms and counts go to the tasks. Documents are
    handled in stretches small enough for every item's scores to fit into a task.
    """
    spark = documents.sparkSession
    numbered = documents.select(F.monotonically_increasing_id().alias("number"), F.col(id_column).cast("long").alias("doc_id"),
                                text_bytes(text_column).alias("text"))

    @F.arrow_udf("array<binary>")
    def distinct_terms(texts: pa.Array) -> pa.Array:
        return pa.array([sorted(set(split_terms(text.as_py()))) for text in texts], pa.list_(pa.binary()))

    asked = store(items.select(F.monotonically_increasing_id().alias("number"), F.col(item_column).alias("item_id"),
                               distinct_terms(text_bytes(item_text_column)).alias("terms")).where(F.size("terms") > 0),
                  "search-items")
    blocks = math.ceil((asked.agg(F.sum(F.size("terms"))).first()[0] or 0) / BLOCK_TERMS)
    found = spark.createDataFrame([], "number long, doc_id long, score long")
    for block in range(blocks):
        queries = asked.where(F.pmod(F.xxhash64("number"), F.lit(blocks)) == block).select("number", "terms").collect()
        terms = sorted({bytes(term) for query in queries for term in query["terms"]})
        place = {term: number for number, term in enumerate(terms)}
        postings = _find_postings(numbered, terms)
        size = postings.where("length > 0").agg(F.count("*"), F.sum("length")).first()
        if not size[0]:
            break
        holders = {row["term"]: row["count"] for row in
                   postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect()}
        owners = _Owners([(item, place[bytes(term)]) for item, query in enumerate(queries) for term in query["terms"]],
                         holders, len(terms), *size)
        numbers = spark.createDataFrame([(i, query["number"]) for i, query in enumerate(queries)], "item int, number long")
        best = _search_block(postings, owners, len(queries), top)
        found = found.union(best.join(numbers, "item").select("number", "doc_id", "score"))

    rank = F.row_number().over(Window.partitionBy("number").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    ranked = found.withColumn("rank", rank).where(F.col("rank") <= top)
    return ranked.join(asked.select("number", "item_id"), "number").select("item_id", "rank", "doc_id", "score")
