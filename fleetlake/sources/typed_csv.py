"""Reading CSV with declared types, where a record that does not fit is kept apart instead of being coerced."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType, TimestampType

from fleetlake.sources.sinks import CSV_OPTIONS, TIMESTAMP_FORMAT


# Stands for an empty quoted value while it is read, as the reader takes an empty text for null.
_EMPTY = "\0empty\0"


def _parsed(text: Column, dtype: DataType) -> Column:
    """A text as its declared type, null where it does not fit."""
    if isinstance(dtype, StringType):
        return text
    if isinstance(dtype, TimestampType):
        return F.try_to_timestamp(text, F.lit(TIMESTAMP_FORMAT))
    if isinstance(dtype, (StructType, ArrayType, MapType)):
        return F.from_json(text, dtype, {"timestampFormat": TIMESTAMP_FORMAT})
    return text.try_cast(dtype)


def read_typed_csv(spark: SparkSession, path: str, declared: StructType, always: tuple[str, ...] = ()) -> DataFrame:
    """The declared columns of a CSV folder written by ``write_csv``, with ``legible``, ``columna_invalida`` and ``original``.

    A record is legible if every value fits its type. Of others only the
    columns in ``always`` are filled; ``columna_invalida`` names the first
    column that does not fit, and ``original`` keeps the record's text as JSON.
    Nothing is inferred from the content.
    """
    read = spark.read.options(multiLine=True, inferSchema=False, emptyValue=_EMPTY, **CSV_OPTIONS).csv(path)
    texts = read.select(*[F.when(F.col(f"`{name}`") == _EMPTY, "").otherwise(F.col(f"`{name}`")).alias(name)
                          for name in declared.names])
    parsed = texts.select(F.struct(*declared.names).alias("text"),
                          F.struct(*[_parsed(F.col(f.name), f.dataType).alias(f.name) for f in declared]).alias("value"))
    invalid = F.coalesce(*[F.when(F.col("text")[name].isNotNull() & F.col("value")[name].isNull(), name)
                           for name in declared.names])
    legible = F.col("columna_invalida").isNull()
    return parsed.withColumn("columna_invalida", invalid).select(
        *[(F.col("value")[name] if name in always else F.when(legible, F.col("value")[name])).alias(name)
          for name in declared.names],
        legible.alias("legible"), "columna_invalida", F.when(~legible, F.to_json("text")).alias("original"))
