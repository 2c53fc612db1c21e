"""Ranked search, the hash-tree manifest and shards against plain Python versions."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from fleetlake.llm import manifest, queries, ranked_search, sharding

SCHEMA = "doc_id long, text string, source string, lang string, n_chars int, number int, shard string"


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: repeated ids and rows, nulls, empty, very long and non-Latin texts, one source with most rows."""
    draw = random.Random(11)
    words = [f"w{i}" for i in range(80)] + ["The", "the", "und", "É", "é", "日本", "a-b", "x_y", "\u0085", "1.5"]
    out = [(i, " ".join(draw.choices(words, k=draw.choice([0, 1, 5, 40]))), draw.choice(["a", "a", "a", "b", None, ""]),
            draw.choice(["en", None]), 7, 1, "clash") for i in range(300)]
    out += [(7, "the same row\nagain", "a", None, None, 1, None)] * 200
    out += [(None, "no id", "a", "en", 5, 1, None), (None, None, None, None, None, None, None), (900, None, "c", "en", 0, 1, "x"),
            (901, "", "c", "en", 0, 1, "x"), (902, "the long w1 " * 20000, "d", "en", 1, 1, "x")]
    draw.shuffle(out)
    return out


def plain_terms(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def plain_ranking(rows, items, top):
    counts = [Counter(plain_terms(row[1])) for row in rows]
    documents, words = sum(map(bool, counts)), sum(sum(c.values()) for c in counts)
    holders = Counter(term for c in counts for term in c)
    out = []
    for item_id, text in items:
        scores = []
        for row, count in zip(rows, counts):
            damping = 50 + 50 * sum(count.values()) * documents // words
            score = sum(math.floor(1000 * math.log((2 * documents + 2) / (2 * holders[term] + 1)))
                        * (10**9 * count[term] // (1000 * count[term] + 20 * damping))
                        for term in set(plain_terms(text)) if count[term])
            if score > 0:
                scores.append((-score, row[0] is None, row[0] or 0))
        out += [(item_id, rank, None if no_id else doc_id, -score)
                for rank, (score, no_id, doc_id) in enumerate(sorted(scores)[:top], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("limits", [{}, {"TASK_SCORES": 64, "BLOCK_TERMS": 9}])
def test_ranking_matches_scores_of_all_documents(spark, rows, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(ranked_search, name, value)
    items = [(1, "w1 W2 the É 日本 w1"), (2, "w3"), (2, "w3"), (3, None), (4, "- _ ."), (5, "unheard of"), (6, "again same ROW"),
             (None, "w5 w6 und")]
    documents = spark.createDataFrame(rows, SCHEMA).repartition(5)
    asked = spark.createDataFrame([(*item, "clash") for item in items], "item_id long, text string, doc_id string")
    got = ranked_search.search_documents(documents, asked, top=12)
    assert sorted(map(tuple, got.collect()), key=str) == plain_ranking(rows, items, 12)


def test_search_without_documents_or_items(spark, rows):
    documents, items = spark.createDataFrame(rows[:5], SCHEMA), spark.createDataFrame([(1, "w1")], "item_id long, text string")
    assert ranked_search.search_documents(documents.limit(0), items).count() == 0
    assert ranked_search.search_documents(documents, items.limit(0)).count() == 0


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_leaf(*values):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_tree(leaves):
    """Root, and the joined siblings of every leaf."""
    proofs, level, at = [""] * len(leaves), leaves, list(range(len(leaves)))
    while len(level) > 1:
        runs = [level[i:i + 3] for i in range(0, len(level), 3)]
        for leaf, place in enumerate(at):
            run = runs[place // 3]
            proofs[leaf] += "".join(run[:place % 3] + run[place % 3 + 1:])
        level, at = ["".join(run) for run in runs], [place // 3 for place in at]
        level = [digest(joined) for joined in level]
    return level[0], proofs


def plain_manifest(rows):
    groups = defaultdict(list)
    for doc_id, text, source, lang, n_chars, *_ in rows:
        groups[source].append((doc_id is not None, doc_id or 0, plain_leaf(doc_id, source, lang, n_chars, text)))
    order = sorted(groups, key=lambda source: (source is not None, (source or "").encode()))
    trees = {source: plain_tree([leaf for *_, leaf in sorted(groups[source])]) for source in order}
    root, upper = plain_tree([trees[source][0] for source in order])
    return sorted((leaf, trees[source][0], root, digest(proof + above)) for source, above in zip(order, upper)
                  for (*_, leaf), proof in zip(sorted(groups[source]), trees[source][1]))


@pytest.mark.parametrize("copies", [0, 2500])
def test_manifest_matches_plain_trees(spark, rows, copies):
    # With the additional rows the tree of source a fills several blocks.
    rows = rows + [(1000 + i % 2300, "more", "a", "en", 4, 1, "x") for i in range(copies)]
    documents = spark.createDataFrame(rows, SCHEMA).repartition(4)
    checks = queries.manifest_checks(documents, F.when(F.col("doc_id") == 7, F.translate("text", "\n", ""))
                                     .otherwise(F.col("text"))).collect()
    assert sorted((r.leaf, r.subroot, r.root, r.proof_sha256) for r in checks) == plain_manifest(rows)
    assert all(r.verified == (r.folded_root == r.root) for r in checks)
    broken = [r for r in checks if not r.verified]
    assert len(broken) == 200 and {r.doc_id for r in broken} == {7}


def test_manifest_of_few_rows(spark):
    one = spark.createDataFrame([(1, "only", None, None, 4, 1, None)], SCHEMA)
    row = queries.manifest_checks(one, F.col("text")).first()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.proof_sha256 == digest("")
    assert queries.manifest_checks(one.limit(0), F.col("text")).count() == 0


@pytest.mark.parametrize("range_rows", [250_000, 60])
def test_shards_are_even_and_gapless(spark, rows, monkeypatch, range_rows):
    monkeypatch.setattr(sharding, "RANGE_ROWS", range_rows)
    documents = spark.createDataFrame([row for row in rows if row[0] != 902], SCHEMA).repartition(6)
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 1
    # Most rows share one key, so borders must fall between equal rows.
    placed = sharding.place_in_shards(documents, size, F.col("doc_id"), shards=7).withColumn("size", size).collect()
    assert Counter((r.doc_id, r.text, r.source) for r in placed) == Counter((r[0], r[1], r[2]) for r in rows if r[0] != 902)
    shards = defaultdict(list)
    for row in placed:
        shards[row["shard"]].append(row)
    sizes = [sum(row["size"] for row in shards[i]) for i in range(7)]
    largest = max(row["size"] for row in placed)
    assert max(sizes) - min(sizes) <= 2 * largest and len(shards) == 7
    last = -1
    for i in range(7):
        ordered = sorted(shards[i], key=lambda row: row["slot"])
        assert [row["slot"] for row in ordered] == list(range(len(ordered)))
        keys = [-1 if row["doc_id"] is None else row["doc_id"] for row in ordered]
        assert keys == sorted(keys) and keys[0] >= last
        last = keys[-1]


def test_few_rows_and_written_shards(spark, tmp_path):
    rows = spark.createDataFrame([(1, 5), (2, 0), (3, None)], "id long, words int")
    placed = sharding.place_in_shards(rows, F.col("words"), F.col("id"), shards=4)
    sharding.write_shards(placed, str(tmp_path / "shards"))
    read = spark.read.parquet(str(tmp_path / "shards"))
    assert sorted(row["id"] for row in read.collect()) == [1, 2, 3]
    assert sharding.place_in_shards(rows.limit(0), F.col("words"), F.col("id")).count() == 0
