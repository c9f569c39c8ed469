"""Training shards that all hold the same mixture of sources.

Rows are shuffled within their source by a seeded hash.  The row ranked r of
n in its source gets the fractional rank (2r + 1) / 2n, so every source is
spread evenly over 0..1.  Sorting all rows by fractional rank interleaves the
sources in proportion to their size, and cutting that order into equal runs
gives shards whose row counts differ by one at most.

Ranks are counted without gathering a source or the whole table: rows fall
into cells of the sort key, a small table of cell sizes gives each cell's
first rank, and rows are numbered inside their cell only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadwatch.llm.tables import table

CELL_BITS = 12
CELLS = 1 << CELL_BITS


def interleave(rows: DataFrame, shards: int, id_column: str, source_column: str,
               seed: int = 17) -> DataFrame:
    """Adds ``shard`` (0 to shards-1) and ``slot`` (position in the shard, from 0).

    Rows without a source form a source of their own.  Equal rows are kept
    and numbered one by one.  The order depends on the seed, the ids and the
    other columns, never on how the input is partitioned.
    """
    others = [F.col(f"`{c}`") for c in rows.columns]
    keyed = rows.select(
        F.struct(*others).alias("row"),
        # Null and '' stay apart, and joins below need no null-safe comparison.
        F.coalesce(F.concat(F.lit("="), F.col(f"`{source_column}`").cast("string")),
                   F.lit("")).alias("source"),
        F.xxhash64(F.lit(seed), F.col(f"`{id_column}`")).alias("order"),
        F.xxhash64(*others).alias("tie"),
    ).withColumn("cell", F.shiftrightunsigned("order", 64 - CELL_BITS))

    in_source = Window.partitionBy("source")
    before = in_source.orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = (keyed.groupBy("source", "cell").agg(F.count(F.lit(1)).alias("n"))
             .select("source", "cell", F.sum("n").over(in_source).alias("total"),
                     F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first")))
    number = F.row_number().over(
        Window.partitionBy("source", "cell").orderBy("order", "tie")) - 1
    ranked = (keyed.withColumn("number", number).join(cells, ["source", "cell"])
              .withColumn("fraction", (2 * (F.col("first") + F.col("number")) + 1)
                          / (2 * F.col("total")))
              .select("row", "source", "fraction",
                      F.floor(F.col("fraction") * CELLS).alias("cell")))

    everything = Window.partitionBy(F.lit(0))  # at most CELLS rows
    before = everything.orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = (ranked.groupBy("cell").agg(F.count(F.lit(1)).alias("n"))
             .select("cell", F.sum("n").over(everything).alias("total"),
                     F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first")))
    number = F.row_number().over(Window.partitionBy("cell").orderBy("fraction", "source")) - 1
    placed = (ranked.withColumn("number", number).join(cells, "cell")
              .withColumn("position", F.col("first") + F.col("number"))
              .withColumn("shard", F.expr(f"position * {shards} div total").cast("int")))
    start = F.expr(f"(shard * total + {shards - 1}) div {shards}")
    return placed.select("row.*", "shard", (F.col("position") - start).alias("slot"))


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in eight shards of the same source mixture (equal row counts)."""
    text = F.coalesce("text", F.lit(""))
    documents = table(spark, root, "documents").select(
        "doc_id", "source",
        (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return interleave(documents, 8, "doc_id", "source").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source")
