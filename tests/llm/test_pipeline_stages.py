"""Every stage of the corpus pipeline on small made-up documents with odd rows."""

import random

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, key_id string, key_text int, size string"
PASSAGE = "\n".join(f"A line of some length that two made-up documents share, number {i}." for i in range(4))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder with documents and labels; the toxic vocabulary is made up."""
    draw = random.Random(2)
    clean, foul = [f"clean{i}" for i in range(200)], [f"foul{i}" for i in range(5)]

    def text(words, count=60):
        return " ".join(draw.choices(words, k=count))

    rows = [(i, text(clean), "en", f"s{i % 3}") for i in range(80)]
    rows += [(i, text(clean, 30) + " " + text(foul, 20), "en", "s0") for i in range(80, 110)]
    base = text(clean, 400)
    rows += [(200, base, "en", "s1"), (201, base, "en", "s1"), (202, base + " clean1", "en", "s2"), (200, base, "en", "s1")]
    rows += [(300, text(clean) + "\n" + PASSAGE, "en", "s1"), (301, text(clean) + "\n" + PASSAGE, "en", "s2")]
    rows += [(None, text(clean), None, None), (None, None, None, None), (400, None, "en", "s1"), (401, "", "en", "s1"),
             (402, "clean1 " * 30_000, "en", None)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    documents = spark.createDataFrame([(*row, 0, "clash", 1, "clash") for row in rows], SCHEMA)
    documents.repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i >= 80)) for i in range(20, 105)] + [(None, 1)], "doc_id long, toxic int").write.parquet(
        f"{folder}/labels.parquet")
    return folder


def ids(frame):
    return sorted(row["doc_id"] if row["doc_id"] is not None else -1 for row in frame.collect())


@pytest.fixture
def docs(spark, tables):
    return spark.read.parquet(f"{tables}/documents.parquet")


def test_toxic_documents_go(spark, docs, tables):
    kept = corpus_pipeline.drop_toxic(spark, docs, tables)
    assert kept.columns == docs.columns
    assert ids(kept) == [i for i in ids(docs) if not 80 <= i < 110]


def test_copied_lines_go_from_the_later_document(spark, docs, tables):
    kept = corpus_pipeline.drop_copied_lines(spark, docs, tables)
    assert kept.columns == docs.columns
    texts = {row["doc_id"]: row["text"] for row in kept.where("doc_id is not null").collect()}
    assert PASSAGE in texts[300] and "share" not in texts[301]
    assert texts[400] is None and texts[401] == "" and 201 not in texts


def test_one_near_duplicate_stays(spark, docs, tables):
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, tables)
    assert kept.columns == docs.columns
    found = ids(kept)
    assert found.count(200) == 1 and 201 not in found and set(range(80)) <= set(found)
    assert 400 in found and 401 not in found


def test_mix_returns_whole_texts_and_any_column(spark, docs, tables):
    mixed = corpus_pipeline.mix_by_weight(spark, docs, tables)
    assert mixed.columns == docs.columns
    assert {row["text"] for row in mixed.collect()} <= {row["text"] for row in docs.collect()}


def test_every_text_is_encoded(spark, docs, tables):
    encoded = corpus_pipeline.encode_texts(spark, docs, tables)
    assert ids(encoded) == ids(docs)
    assert all(bool(row["token_ids"]) for row in encoded.where("doc_id < 400").collect())


def test_whole_run_and_empty_tables(spark, docs, tables, tmp_path):
    assert corpus_pipeline.run(spark, tables).count() > 60
    docs.limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{tables}/labels.parquet").limit(0).write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
