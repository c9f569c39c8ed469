"""Input tables, and files that tasks write to or read from shared storage."""

from __future__ import annotations

import uuid
from urllib.parse import unquote, urlparse

import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession

from roadwatch.session import checkpoint_root


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Name of a folder, not used before, that the driver and all tasks can reach."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"


# Makes Spark delete the shuffle files of a query once it has ended.
RELEASE = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def written(df: DataFrame, purpose: str) -> DataFrame:
    """The same rows read from a table in shared storage.

    Later steps then neither repeat the work nor depend on the executors that
    did it, so its shuffle files are released at once.
    """
    path = new_folder(df.sparkSession, purpose)
    conf = df.sparkSession.conf
    before = conf.get(RELEASE, "false")
    conf.set(RELEASE, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(RELEASE, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def file_system(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """File system and path for a URI (``file:``, ``hdfs:``, ``s3:``) or an absolute path."""
    return pyarrow.fs.FileSystem.from_uri(uri)


def mounted_path(uri: str) -> str | None:
    """Path under which tasks can memory-map the file, if its storage is mounted."""
    parts = urlparse(uri)
    return unquote(parts.path) if parts.scheme in ("", "file") else None
