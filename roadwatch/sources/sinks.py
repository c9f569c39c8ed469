"""Writers whose reruns change nothing.

Outputs are written once per input and code version: a rerun that finds a
committed output (its commit marker) leaves it as it is.  Nothing is ever
deleted, so a path handed in by a caller is safe.
"""

from __future__ import annotations

import hashlib
import pathlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.session import OUTPUT_TAG_KEY, checkpoint_root

_CODE_DIGEST: str | None = None


def code_digest() -> str:
    """Digest of this package's source, so a changed job never reuses old output."""
    global _CODE_DIGEST
    if _CODE_DIGEST is None:
        h = hashlib.sha256()
        for p in sorted(pathlib.Path(__file__).resolve().parents[1].rglob("*.py")):
            h.update(p.read_bytes())
        _CODE_DIGEST = h.hexdigest()[:16]
    return _CODE_DIGEST


def input_fingerprint(*frames: DataFrame) -> str:
    """Digest of the files behind the given DataFrames and of the code.

    A file counts with its path, length and modification time, so a table that
    was rewritten in place gives a new digest.  Spark lists and combines them.
    """
    h = hashlib.sha256(code_digest().encode())
    for df in frames:
        m = F.col("_metadata")
        files = df.select(F.xxhash64(m["file_path"], m["file_size"],
                                     m["file_modification_time"]).alias("file")).distinct()
        h.update(repr(files.agg(F.count("file"), F.bit_xor("file")).first()).encode())
    return h.hexdigest()[:20]


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return fs.exists(jpath)


MARKER = "_COMMITTED"


def committed_folder(spark: SparkSession, path: str) -> str | None:
    """The folder holding the committed output at ``path``, or None."""
    fs, marker = _fs(spark, f"{path.rstrip('/')}/{MARKER}")
    if not fs.exists(marker):
        return None
    stream = fs.open(marker)
    try:
        name = spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8").strip()
    finally:
        stream.close()
    return f"{path.rstrip('/')}/{name}"


def committed(spark: SparkSession, path: str) -> bool:
    return committed_folder(spark, path) is not None


def write_once(df: DataFrame, path: str, partition_by: list[str] | None = None,
               fmt: str = "parquet") -> str:
    """Write ``df`` under ``path`` once; returns the folder holding the committed data.

    Each attempt writes a fresh ``attempt-<id>`` folder, then creates the
    commit marker exclusively: the first attempt to finish wins, a concurrent
    or failed attempt is simply never read, and nothing is deleted.
    """
    spark = df.sparkSession
    done = committed_folder(spark, path)
    if done:
        return done
    name = f"attempt-{uuid.uuid4().hex}"
    w = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(f"{path.rstrip('/')}/{name}")
    fs, marker = _fs(spark, f"{path.rstrip('/')}/{MARKER}")
    try:
        out = fs.create(marker, False)
        out.write(bytearray(name.encode()))
        out.close()
    except Exception:
        if not fs.exists(marker):
            raise
    return committed_folder(spark, path)


def read_batches(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame | None:
    """The committed ``root/batch_id=N`` outputs as one table, with their ``batch_id``."""
    fs, jroot = _fs(spark, root)
    if not fs.exists(jroot):
        return None
    names = [st.getPath().getName() for st in fs.listStatus(jroot) if st.isDirectory()]
    folders = [committed_folder(spark, f"{root.rstrip('/')}/{name}") for name in names if name.startswith("batch_id=")]
    folders = [folder for folder in folders if folder]
    if not folders:
        return None
    batch = F.regexp_extract("_metadata.file_path", "/batch_id=([0-9]+)/attempt-", 1)
    return spark.read.format(fmt).load(folders).select("*", batch.cast("int").alias("batch_id"))


def job_output(spark: SparkSession, job: str, *inputs: DataFrame) -> str:
    """Stable output folder of ``job`` for these inputs under the checkpoint root."""
    tag = spark.conf.get(OUTPUT_TAG_KEY, "") or ""
    run = f"{tag}-{input_fingerprint(*inputs)}" if tag else input_fingerprint(*inputs)
    return f"{checkpoint_root(spark)}/roadwatch/{job}/{run}"


# Raise this number when a change makes the state of running streams unreadable.
STREAM_VERSION = 4


def stream_output(spark: SparkSession, job: str, source: str) -> str:
    """Folder of a stream: the same for a job and source, whatever has arrived since."""
    tag = spark.conf.get(OUTPUT_TAG_KEY, "") or "stream"
    run = hashlib.sha256(source.rstrip("/").encode()).hexdigest()[:20]
    return f"{checkpoint_root(spark)}/roadwatch/{job}/{tag}-v{STREAM_VERSION}-{run}"


def write_and_read(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """``write_once`` then read the table back with the written schema.

    Reading with the declared schema keeps partition values as written (a
    camera named ``123`` stays a string) and skips schema inference.
    """
    folder = write_once(df, path, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(folder).select(*df.columns)


def write_by_camera(df: DataFrame, path: str) -> DataFrame:
    """``write_and_read`` with a folder per camera.

    The folder name is a column of its own: Spark would read an empty camera
    name back as null from the folders.
    """
    return write_and_read(df.withColumn("camera_folder", camera_folder()), path, ["camera_folder"]).drop("camera_folder")


def camera_folder(camera: str = "camera"):
    return F.concat(F.lit("camera-"), F.col(camera))


def measured(df: DataFrame, purpose: str) -> DataFrame:
    """The same rows from a new table, so that Spark knows their size.

    Joins then broadcast them only if they are below the session's threshold.
    """
    path = f"{checkpoint_root(df.sparkSession)}/roadwatch/{purpose}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
