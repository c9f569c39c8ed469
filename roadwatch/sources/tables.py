"""Tables at rest: one Parquet file or folder per table under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema: StructType | None = None) -> DataFrame:
    """A table by name; with ``schema`` the files are read with that declared schema."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(root, name))


def read_topic_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table in the topic layout, read with the declared message schema."""
    from roadwatch.schemas import TOPIC_SCHEMA
    return read_table(spark, root, name, TOPIC_SCHEMA)


def read_detections(spark: SparkSession, root: str, name: str = "frame_detections") -> DataFrame:
    """Detector output, read with the declared detection schema."""
    from roadwatch.schemas import DETECTIONS_SCHEMA
    return read_table(spark, root, name, DETECTIONS_SCHEMA)