"""Topics: the Kafka source and sink, or folders of messages in the same layout.

``fmt="kafka"`` uses Spark's Kafka connector (it must be on the classpath);
any file format reads and writes folders of messages with the Kafka
columns.  Spark's Kafka source tracks progress in its own checkpoint and
never commits consumer-group offsets, so a replay leaves the topic as it was.
"""

from __future__ import annotations

import posixpath
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadwatch.functions import wire
from roadwatch.operators.messages import distinct_positions
from roadwatch.schemas import POSITION, TOPIC_SCHEMA


@dataclass(frozen=True)
class Topic:
    """Where a topic lives: ``Topic("kafka", {...})``, or ``Topic("parquet", {"path": folder})``.

    The options are those of Spark's source or sink, so a Kafka topic is read with
    ``subscribe`` and written with ``topic``.
    """

    fmt: str
    options: dict


def _glob(path: str) -> str:
    # A file stream source needs a folder or a glob; a glob of one name matches
    # a single-file table and a folder table alike.
    head, tail = posixpath.split(path.rstrip("/"))
    return path if any(ch in tail for ch in "*?[{") else f"{head}/{{{tail}}}"


def follow_files(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet",
                 options: dict | None = None) -> DataFrame:
    """A table at rest as a stream of its files, new ones included."""
    return spark.readStream.schema(schema).options(**(options or {})).format(fmt).load(_glob(path))


def read_topic(spark: SparkSession, fmt: str = "kafka", options: dict | None = None,
               stream: bool = False) -> DataFrame:
    """Read a topic from its earliest offset, as a bounded replay or a live stream."""
    opts = dict(options or {})
    if fmt == "kafka":
        opts.setdefault("startingOffsets", "earliest")
        if not stream:
            opts.setdefault("endingOffsets", "latest")
        reader = spark.readStream if stream else spark.read
        return reader.format("kafka").options(**opts).load()
    path = opts.pop("path")
    if stream:
        return follow_files(spark, path, TOPIC_SCHEMA, fmt, opts)
    return spark.read.schema(TOPIC_SCHEMA).options(**opts).format(fmt).load(path)


def frame_rows(messages: DataFrame, stream: bool = False) -> DataFrame:
    """Each message once, as a frame row: camera, payload, sequence number, capture time."""
    if stream:
        m = messages.dropDuplicates(POSITION)
    else:
        m = distinct_positions(messages)
    return m.select("partition", "offset", wire.key_text(F.col("key")).alias("camera"),
                    F.col("offset").alias("seq"), F.col("timestamp").alias("ts"),
                    F.col("value").alias("image"))


def as_messages(df: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """Project exactly the key and value: a leftover ``partition`` column would steer the Kafka sink."""
    return df.select(F.col(key).alias("key"), F.col(value).alias("value"))


def write_topic(df: DataFrame, fmt: str = "kafka", options: dict | None = None) -> None:
    """Append messages (key and value only) to a topic or a message folder."""
    opts = dict(options or {})
    out = as_messages(df)
    if fmt == "kafka":
        out.write.format("kafka").options(**opts).save()
        return
    path = opts.pop("path")
    out.write.mode("append").options(**opts).format(fmt).save(path)
