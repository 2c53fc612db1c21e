"""Published tables: readers follow a pointer to the newest complete version.

A load writes its tables into a fresh version folder and publishes them together
when all are complete. The pointer is an empty file named after the version, so it
is there or not, never half-written; of several, the newest version counts. Readers
that opened an older version keep it, as no run deletes another run's files.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from fleetlake.sources.sinks import path_exists, shared_dir


class NothingPublished(LookupError):
    """No load has published a complete version yet."""


class Area:
    """The versions of one load's tables, in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def new_version(self) -> str:
        """Name of a version to write; it becomes visible when it is published."""
        return f"{_dt.datetime.now(_dt.timezone.utc):%Y%m%dT%H%M%S.%f}-{uuid.uuid4().hex[:8]}"

    def path(self, version: str, table: str) -> str:
        return f"{self.folder}/versions/{version}/{table}"

    def _pointers(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/published")
        return path, path.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf())

    def publish(self, version: str) -> None:
        """Make a version the one that readers get; call it when all its tables are written."""
        path, files = self._pointers()
        files.mkdirs(path)
        files.createNewFile(self.spark._jvm.org.apache.hadoop.fs.Path(path, version))

    def current(self) -> str:
        """The newest published version."""
        path, files = self._pointers()
        names = [entry.getPath().getName() for entry in files.listStatus(path)] if files.exists(path) else []
        if not names:
            raise NothingPublished(f"no version is published in {self.folder}")
        return max(names)

    def read(self, table: str, version: str | None = None) -> DataFrame:
        """A table of the current version, or of a given one."""
        return self.spark.read.parquet(self.path(version or self.current(), table))

    def has(self, table: str) -> bool:
        """Whether the current version holds a table."""
        return path_exists(self.spark, self.path(self.current(), table))


def area_of(spark: SparkSession, job: str, base_dir: str, folder: str | None = None) -> Area:
    """Where ``job`` publishes what it makes of ``base_dir``: ``folder``, else a place in the session's shared folder."""
    source = hashlib.sha256(base_dir.rstrip("/").encode()).hexdigest()[:16]
    return Area(spark, folder or f"{shared_dir(spark)}/areas/{job}/{source}")
