"""Corpus jobs over the tables of a folder: each applies one operator to its whole table."""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm import (byte_bpe, chat, lines, manifest, mixing, nearest, passages, pseudo_likelihood, quality_rules,
                           ranked_search, sharding, simhash, toxicity)
from fleetlake.llm.common import read_table, text_bytes


def held_out(id_column: str = "doc_id") -> Column:
    """True for the fifth of the ids on which the toxicity classifier is judged, never taught."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def toxicity_model(spark: SparkSession, documents: DataFrame, base_dir: str) -> toxicity.ToxicityModel:
    """The classifier taught by the folder's labels, without the held-out ids."""
    labels = read_table(spark, base_dir, "labels")
    return toxicity.fit_toxicity(documents.where(~held_out()), labels.where(~held_out()))


def toxic_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document; ``predicted`` is 1 from a score of 0.5."""
    documents = read_table(spark, base_dir, "documents")
    score = toxicity.toxicity_score("text", toxicity_model(spark, documents, base_dir))
    scored = documents.select("doc_id", held_out().alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 10 nearest other embeddings of every row whose vec_id is divisible by 100."""
    return nearest.nearest_neighbours(read_table(spark, base_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Per conversation, what its formatted examples hold when they are read back.

    Examples are parsed one by one; a conversation's turns come from its
    longest example, the trainable text from all of them in order.
    """
    @F.arrow_udf("struct<turns_sha256: string, reply: string>")
    def read_back(formatted: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        rows = []
        for text, start, end in zip(formatted, starts, ends):
            text = text.as_py()
            turns = "".join(f"{role}\n{said}\n" for role, said in chat.parse_turns(text))
            rows.append({"turns_sha256": hashlib.sha256(turns.encode()).hexdigest(),
                         "reply": chat.unescape(text[start.as_py():end.as_py()])})
        return pa.array(rows, pa.struct([("turns_sha256", pa.string()), ("reply", pa.string())]))

    examples = chat.expand_replies(conversations)
    read = examples.select("conv_id", "n_turns", F.length("formatted").cast("long").alias("characters"),
                           read_back("formatted", "target_start", "target_end").alias("read"))
    replies = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("n_turns", "read.reply"))),
                                       lambda entry: entry["reply"]), "")
    return (read.groupBy("conv_id").agg(F.max(F.struct("n_turns", "read.turns_sha256")).alias("whole"),
                                        replies.alias("replies"), F.sum("characters").alias("formatted_chars"))
            .select("conv_id", "whole.n_turns", "whole.turns_sha256",
                    F.length("replies").cast("long").alias("loss_chars"),
                    F.sha2(F.col("replies").cast("binary"), 256).alias("loss_sha256"), "formatted_chars"))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: 3-word shingles, at most 2 differing bits."""
    rows = simhash.near_duplicates(read_table(spark, base_dir, "documents"))
    return rows.select(F.col("key_id").alias("doc_id"),
                       F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return quality_rules.measure_quality(read_table(spark, base_dir, "documents"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that a mix with source weights 1, 2, 3, ... takes of every document."""
    mixed = mixing.mix_sources(read_table(spark, base_dir, "documents"))
    return mixed.select(F.col("key_id").alias("doc_id"), "size", "source_size", "target", "taken")


def token_round_trip(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the bytes decoded from them.

    ``tokenizer_dir`` holds the rank file and defaults to the variable TOKENIZER_DIR.
    """
    return encoded_digests(read_table(spark, base_dir, "documents"), tokenizer_dir)


def encoded_digests(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")

    numbers = pa.array([b"%d " % rank for rank in range(len(byte_bpe.read_ranks(ranks)))], pa.large_binary())

    @F.arrow_udf("string")
    def digest(arrays: pa.Array) -> pa.Array:
        return pa.array([hashlib.sha256(written[:-1]).hexdigest()
                         for written in byte_bpe.joined_entries(numbers, arrays)], pa.string())

    encoded = byte_bpe.encode_documents(documents, ranks)
    return encoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                          digest("token_ids").alias("ids_sha256"),
                          F.sha2(byte_bpe.decode("token_ids", ranks), 256).alias("decoded_sha256"))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that start anywhere else too."""
    documents = read_table(spark, base_dir, "documents")

    @F.arrow_udf("struct<n_removed: long, n_spans: long, kept_sha256: string>")
    def cut(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        rows = []
        for text, found in zip(texts, ranges):
            text = text.as_py()
            kept, runs = passages.cut_ranges(text, found.as_py())
            rows.append({"n_removed": len(text) - len(kept), "n_spans": len(runs),
                         "kept_sha256": hashlib.sha256(kept).hexdigest()})
        return pa.array(rows, pa.struct([("n_removed", pa.int64()), ("n_spans", pa.int64()),
                                         ("kept_sha256", pa.string())]))

    changed = (passages.find_repeats(documents).select("doc", cut("text", "ranges").alias("cut"))
               .groupBy("doc").agg(F.first("cut").alias("cut")))
    # Most texts stay as they are: only their digests are joined.
    whole = documents.select("doc_id", F.xxhash64("doc_id", "text").alias("doc"),
                             F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                             F.sha2(text_bytes("text"), 256).alias("sha256"))
    return whole.join(changed, "doc", "left").select(
        "doc_id", "n_bytes", F.coalesce("cut.n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce("cut.n_spans", F.lit(0)).alias("n_spans"), F.coalesce("cut.kept_sha256", "sha256").alias("kept_sha256"))


def aligned_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's text without the lines it shares with an earlier one, and how many lines went."""
    documents = read_table(spark, base_dir, "documents").select("doc_id", "text", F.col("text").alias("original"))
    kept = lines.remove_copied_lines(documents)
    count = [F.coalesce(F.size(F.split(name, "\n")), F.lit(0)) for name in ("original", "text")]
    emptied = (F.col("text") == "") & (F.col("original") != "")
    return kept.select("doc_id", F.when(emptied, count[0]).otherwise(count[0] - count[1]).alias("n_removed_lines"), "text")


def language_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pseudo-log-likelihood of every document, summed and per word, under a model of the whole corpus."""
    documents = read_table(spark, base_dir, "documents")
    score = pseudo_likelihood.pseudo_likelihood("text", pseudo_likelihood.fit_window_model(documents))
    scored = documents.select("doc_id", score.alias("score"))
    return scored.select("doc_id", "score.n_words", "score.log_likelihood",
                         (F.col("score.log_likelihood") / F.nullif(F.col("score.n_words"), F.lit(0))).alias("per_word"))


def benchmark_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best, by shared terms."""
    return ranked_search.search_documents(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


def manifest_checks(documents: DataFrame, received: Column) -> DataFrame:
    """The manifest of all documents, and whether the text received for each leads to the same root.

    ``received`` is the text as it arrived; the other fields are taken from the documents.
    """
    fields = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    rows = documents.select("doc_id", "source", manifest.digest_of(*fields, "text").alias("digest"),
                            manifest.digest_of(*fields, received).alias("received"))
    proved = manifest.build_manifest(rows, F.col("digest"), F.col("source"), F.col("doc_id"))
    siblings = F.array_join(F.transform("proof", lambda around: F.concat(around["left"], around["right"])), "")
    return (proved.withColumn("folded_root", manifest.fold_proof("received", "proof"))
            .select("doc_id", "leaf", "subroot", "root", F.sha2(siblings.cast("binary"), 256).alias("proof_sha256"),
                    "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")))


def sharded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's shard and slot: 16 shuffled shards of near equal bytes, counting one for the end of each text."""
    rows = read_table(spark, base_dir, "documents").select(
        "doc_id", (F.octet_length(text_bytes("text")) + 1).cast("long").alias("size"), F.crc32(text_bytes("text")).alias("text_crc32"))
    shuffled = F.xxhash64(F.lit(7), "doc_id", "text_crc32")
    placed = sharding.place_in_shards(rows, F.col("size"), shuffled)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
