"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.sources.sinks import run_folder, shared_dir

# Words are runs of characters other than the blank and the controls 9 to 13.
BLANKS = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the session's shared folder, so that lost executors lose no work."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as a compressed table in the shared folder and read it back, for larger intermediate results."""
    path = run_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bound_batches(spark: SparkSession, size: str = "8m") -> None:
    """Let Python workers get texts in batches of about this size, unless the session sets its own bound.

    Without one a batch has 10,000 rows, however long their texts are.
    """
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(setting, None) is None:
        spark.conf.set(setting, size)


def text_bytes(text: Column | str) -> Column:
    """The UTF-8 bytes of a text column; a null text counts as an empty one."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")).cast("binary")


def word_count(text: Column | str) -> Column:
    """Number of words in a text, 0 for null."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.regexp_count(column, F.lit(WORD)), F.lit(0)).cast("long")


def row_key(id_column: str = "doc_id", text_column: str = "text") -> list[Column]:
    """What identifies a document row even when ids repeat: its id and a hash of its text."""
    return [F.col(id_column).alias("key_id"), F.xxhash64(F.col(text_column)).alias("key_text")]
