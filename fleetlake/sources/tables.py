"""Checked reads of the operational tables.

Each table lives at ``<base_dir>/<name>.parquet`` (a file or a folder of
part files). Reads use the declared schema so Catalyst can prune columns and
push filters into the Parquet scan; a stored schema that differs from the
declaration raises :class:`SchemaMismatch` instead of being coerced.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from fleetlake.sources.schemas import SCHEMAS


class SchemaMismatch(ValueError):
    """A stored table does not have the declared columns and types."""


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def _shape(dtype: DataType):
    """Type signature without nullability, for comparisons."""
    if isinstance(dtype, StructType):
        return ("struct", tuple((f.name, _shape(f.dataType)) for f in dtype.fields))
    if isinstance(dtype, ArrayType):
        return ("array", _shape(dtype.elementType))
    if isinstance(dtype, MapType):
        return ("map", _shape(dtype.keyType), _shape(dtype.valueType))
    return dtype.simpleString()


def schema_differences(declared: StructType, stored: StructType) -> list[str]:
    """Human-readable differences between two schemas (empty when they agree)."""
    out = []
    stored_by_name = {f.name: f for f in stored.fields}
    declared_names = {f.name for f in declared.fields}
    for f in declared.fields:
        s = stored_by_name.get(f.name)
        if s is None:
            out.append(f"missing column {f.name}")
        elif _shape(s.dataType) != _shape(f.dataType):
            out.append(f"column {f.name}: stored {s.dataType.simpleString()}, "
                       f"declared {f.dataType.simpleString()}")
    for f in stored.fields:
        if f.name not in declared_names:
            out.append(f"undeclared column {f.name}")
    return out


def stored_layouts(spark: SparkSession, path: str) -> list[str]:
    """One file for every different layout among a table's part files.

    Footers are read by the file system that Spark uses, many at a time. They
    hold no rows, so this takes milliseconds a file; a table in one file needs none.
    """
    files = spark.read.parquet(path).inputFiles()
    if len(files) == 1:
        return files
    jvm, conf = spark._jvm, spark._jsparkSession.sessionState().newHadoopConf()

    def layout(file: str) -> str:
        source = jvm.org.apache.parquet.hadoop.util.HadoopInputFile.fromPath(
            jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file)), conf)
        reader = jvm.org.apache.parquet.hadoop.ParquetFileReader.open(source)
        try:
            return reader.getFileMetaData().getSchema().toString()
        finally:
            reader.close()

    with ThreadPoolExecutor(max_workers=32) as pool:
        return list(dict(zip(pool.map(layout, files), files)).values())


def conform(df: DataFrame, declared: StructType, name: str) -> DataFrame:
    """Exactly the declared columns in their order; a missing one or another type raises instead of being coerced."""
    absent_or_other = [d for d in schema_differences(declared, df.schema) if not d.startswith("undeclared")]
    if absent_or_other:
        raise SchemaMismatch(f"{name}: " + "; ".join(absent_or_other))
    return df.select(*declared.names)


def read_table(spark: SparkSession, base_dir: str, name: str, check: bool = True) -> DataFrame:
    """Read one operational table with its declared schema.

    The check compares the schema in the footer of every part file (metadata
    only, no data scan) with the declaration and raises on any difference.
    """
    declared = SCHEMAS[name]
    path = table_path(base_dir, name)
    if check:
        for file in stored_layouts(spark, path):
            diff = schema_differences(declared, spark.read.parquet(file).schema)
            if diff:
                raise SchemaMismatch(f"{name} at {file}: " + "; ".join(diff))
    return spark.read.schema(declared).parquet(path)


class Tables:
    """Lazy accessor for the tables under one base folder.

    ``Tables(spark, base_dir).deliveries`` reads (and checks) a table the
    first time it is used and returns the same DataFrame afterwards, so a
    job that touches a table twice plans one scan definition.
    """

    def __init__(self, spark: SparkSession, base_dir: str, check: bool = True):
        self.spark = spark
        self.base_dir = base_dir
        self.check = check
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base_dir, name, self.check)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self[name]
        raise AttributeError(name)
