"""A training-data pipeline: filter, de-duplicate, mix and encode the documents of a folder.

Each stage takes the documents that the stage before kept and returns those it
keeps, with the same columns; the last one returns their token ids. Stages are
written as Parquet in between, so a lost executor never costs more than a stage.

Ids may be null or repeated: a row is known by its id and its text together. A
null text counts as an empty one and stays null. Further columns are passed on
whatever their names, and a table without rows gives one without rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.llm import byte_bpe, lines, mixing, simhash, toxicity
from fleetlake.llm.common import bound_batches, read_table, store
from fleetlake.llm.queries import toxicity_model


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a toxicity score below 0.5; those without text have a score too, and repeated rows all stay."""
    bound_batches(spark)
    return docs.where(toxicity.toxicity_score("text", toxicity_model(spark, docs, sf_dir)) < 0.5)


def drop_copied_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the blocks of lines that an earlier document has; those left without any text go.

    Rows without text stay as they are; of repeated rows the first keeps its lines.
    """
    bound_batches(spark)
    marked = docs.withColumn("_had_text", F.length("text") > 0)
    kept = lines.remove_copied_lines(marked)
    return kept.where(~F.coalesce(F.col("_had_text") & (F.length("text") == 0), F.lit(False))).drop("_had_text")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every group of near duplicates; equal rows count once.

    Texts without a word are one group. A row without an id stays only where its whole group has none.
    """
    bound_batches(spark)
    rows = simhash.near_duplicates(docs)
    one = F.min(F.struct(F.col("key_id").isNull().alias("last"), "key_id", "key_text")).alias("one")
    # Groups without any id have no component; their fingerprint tells them apart.
    chosen = rows.groupBy("component_id", F.when(F.col("component_id").isNull(), F.col("fingerprint"))).agg(one).select(
        F.col("one.key_id").alias("_kept_id"), F.col("one.key_text").alias("_kept_text"))
    text_hash = F.xxhash64("text")
    same = F.col("doc_id").eqNullSafe(F.col("_kept_id")) & (text_hash == F.col("_kept_text"))
    row = Window.partitionBy("doc_id", "_text_hash").orderBy("_text_hash")
    return (docs.join(chosen, same, "left_semi").withColumn("_text_hash", text_hash)
            .withColumn("_row", F.row_number().over(row)).where("_row = 1").drop("_row", "_text_hash"))


def mix_by_weight(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The texts that a mix of the sources takes, each whole and as often as comes nearest to its quota.

    Rows without a source form one of their own. Texts without a word fill no quota and go.
    """
    copies = F.round(F.col("taken") / F.greatest("size", F.lit(1))).cast("int")
    taken = (mixing.mix_sources(docs).groupBy(F.col("key_id").alias("_mixed_id"), F.col("key_text").alias("_mixed_text"))
             .agg(F.max(copies).alias("_copies")).where("_copies > 0"))
    same = F.col("doc_id").eqNullSafe(F.col("_mixed_id")) & (F.xxhash64("text") == F.col("_mixed_text"))
    repeated = docs.join(taken, same).withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("_copies"))))
    return repeated.select(*(F.col(f"`{name}`") for name in docs.columns))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """(doc_id, token_ids) of every text, by the rank file in the folder that TOKENIZER_DIR names.

    Null and empty texts have no tokens; every row is encoded, repeated ones too.
    """
    bound_batches(spark)
    return byte_bpe.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"),
                                     cache_bytes=64 << 20)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_copied_lines),
    ("near_dedup", keep_one_of_near_duplicates),
    ("source_mix", mix_by_weight),
    ("byte_bpe", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = store(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
