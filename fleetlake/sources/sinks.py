"""Writers and output folders.

Jobs that persist results write under a *shared* folder that every executor
can reach: the session's ``spark.checkpoint.dir`` (or a ``fleetlake.output.dir``
setting). Each run gets its own fresh sub-folder, so a run never deletes
another run's files and a job that runs twice produces two complete,
identical copies; the newest copy is the current one.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType


# Text form of timestamps in JSON and CSV; six digits keep the microseconds.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder of this session, for lineage cuts and job outputs.

    Uses ``fleetlake.output.dir`` or ``spark.checkpoint.dir``. When neither
    is set and Spark runs in local mode (tests, laptops), a fresh folder is
    made. On a cluster an unset directory is an error, because a
    machine-local folder would be lost with its executor. The context's
    checkpoint directory is pointed below the shared folder when unset, so
    ``DataFrame.checkpoint()`` always writes to shared storage.
    """
    conf = spark.conf
    folder = None
    for key in ("fleetlake.output.dir", "spark.checkpoint.dir"):
        value = conf.get(key, None)
        if value:
            folder = value.rstrip("/")
            break
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None
    if folder is None and sc is not None and sc.getCheckpointDir():
        folder = sc.getCheckpointDir().rstrip("/")
    if folder is None:
        master = sc.master if sc is not None else conf.get("spark.master", "")
        if not str(master).startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
        folder = tempfile.mkdtemp(prefix="fleetlake-")
        conf.set("fleetlake.output.dir", folder)
    if sc is not None and not sc.getCheckpointDir():
        sc.setCheckpointDir(folder + "/checkpoints")
    return folder


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` under the shared folder."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_dir(spark)}/runs/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in any file system that Spark reads."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(hadoop_path)


def write_parquet(df: DataFrame, path: str, partition_by: tuple[str, ...] | list[str] = ()) -> None:
    """Write a table as Parquet; ``path`` must be a folder this run owns."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def stamp_provenance(df: DataFrame, source: str = "SIMULADO") -> DataFrame:
    """Add load provenance to every row: data origin (kept when present) and load time."""
    origin = F.coalesce(F.col("origen_dato"), F.lit(source)) if "origen_dato" in df.columns else F.lit(source)
    return df.withColumn("origen_dato", origin).withColumn("fecha_carga", F.current_timestamp())


def flatten_nested_to_json(df: DataFrame) -> DataFrame:
    """Render every struct, array and map column as JSON text; scalars unchanged.

    The result is safe for CSV: ``to_json`` keeps nulls as null, an empty
    list as ``[]`` and non-ASCII text as is.
    """
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (StructType, ArrayType, MapType)):
            cols.append(F.to_json(F.col(field.name), {"timestampFormat": TIMESTAMP_FORMAT}).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


# How tables are written as CSV and read back: quotes are doubled, backslashes and outer blanks are plain text.
CSV_OPTIONS = {"header": True, "escape": '"', "lineSep": "\n", "ignoreLeadingWhiteSpace": False,
               "ignoreTrailingWhiteSpace": False}
# Values may hold line breaks, so one task reads a whole file; this keeps files small whatever the size of the table.
CSV_FILE_ROWS = 50_000


def write_csv(df: DataFrame, path: str) -> None:
    """CSV with header; every value can be read back as it was, null and empty text apart."""
    df.write.mode("overwrite").options(
        timestampFormat=TIMESTAMP_FORMAT, maxRecordsPerFile=CSV_FILE_ROWS, **CSV_OPTIONS).csv(path)
