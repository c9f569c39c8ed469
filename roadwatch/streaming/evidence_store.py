"""The evidence store: documents written once per micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadwatch.sources import sinks


def store_documents(docs: DataFrame, path: str, batch_id: int, fmt: str = "parquet",
                    options: dict | None = None) -> None:
    """Write one batch of documents; a replayed batch id writes nothing.

    ``fmt`` may name a document-store connector (for example ``mongodb``)
    with its ``options``; file formats go to ``path/batch_id=N``.  A failed
    write raises, which fails the micro-batch so it is retried on restart.
    """
    if fmt in ("parquet", "json", "orc"):
        sinks.write_once(docs, f"{path}/batch_id={batch_id}", fmt=fmt)
    else:
        docs.write.format(fmt).options(**(options or {})).mode("append").save()


def read_documents(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame | None:
    """All committed batches of documents, or None before the first batch."""
    return sinks.read_batches(spark, path, fmt)
