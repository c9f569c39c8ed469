"""Order-dependent numbering without one task per group.

A plain ``row_number() OVER (PARTITION BY camera ORDER BY ...)`` sends a
whole camera to one task, and one camera may send a third of all frames.
These operators cut each group's order into blocks, count rows per block
(a partial aggregation), run the window over the small table of block
counts, and finish with windows that never exceed one block.  Blocks are
offset ranges (at most ``BLOCK_SIZE`` messages of one partition), time
buckets (a camera's messages of one hour, bounded by its frame rate), or
range partitions chosen by Spark's sampler for arbitrary orders.  Results
are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows per block: bounds the largest window partition of the row-level pass.
BLOCK_SIZE = 1 << 18


def _join_on(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    # Null-safe equality: a null camera is one group of its own.
    l, r = left.alias("_l"), right.alias("_r")
    cond = [F.col(f"_l.{k}").eqNullSafe(F.col(f"_r.{k}")) for k in keys]
    extra = [F.col(f"_r.{c}") for c in right.columns if c not in keys]
    return l.join(r, cond).select("_l.*", *extra)


def number_in_order(df: DataFrame, by: list[str], partition: str = "partition",
                    offset: str = "offset", name: str = "ordinal",
                    block_size: int = BLOCK_SIZE) -> DataFrame:
    """0-based position of each row in its group ordered by (partition, offset).

    Rows must be unique within ``by + [partition, offset]``.
    """
    blocked = df.withColumn("_block", F.floor(F.col(offset) / F.lit(block_size)))
    keys = [*by, partition, "_block"]
    counts = blocked.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*by).orderBy(partition, "_block").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select(*keys, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    within = Window.partitionBy(*keys).orderBy(offset)
    return (_join_on(blocked, bases, keys)
            .withColumn(name, F.col("_base") + F.row_number().over(within) - 1)
            .drop("_block", "_base"))


def prior_max(df: DataFrame, partition: str, order: str, value: str, name: str,
              block_size: int = BLOCK_SIZE) -> DataFrame:
    """Largest ``value`` among rows of the same partition with a smaller ``order``."""
    blocked = df.withColumn("_block", F.floor(F.col(order) / F.lit(block_size)))
    keys = [partition, "_block"]
    bmax = blocked.groupBy(*keys).agg(F.max(value).alias("_bmax"))
    before = Window.partitionBy(partition).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    prev = bmax.select(*keys, F.max("_bmax").over(before).alias("_prev"))
    within = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return (_join_on(blocked, prev, keys)
            .withColumn(name, F.greatest(F.col("_prev"), F.max(value).over(within)))
            .drop("_block", "_prev"))


def previous_in_order(df: DataFrame, partition: str, order: str, name: str,
                      block_size: int = BLOCK_SIZE) -> DataFrame:
    """The next smaller ``order`` value in the same partition (null for the first)."""
    blocked = df.withColumn("_block", F.floor(F.col(order) / F.lit(block_size)))
    keys = [partition, "_block"]
    bmax = blocked.groupBy(*keys).agg(F.max(order).alias("_bmax"))
    before = Window.partitionBy(partition).orderBy("_block")
    prev = bmax.select(*keys, F.lag("_bmax").over(before).alias("_prev"))
    within = Window.partitionBy(*keys).orderBy(order)
    return (_join_on(blocked, prev, keys)
            .withColumn(name, F.coalesce(F.lag(order).over(within), F.col("_prev")))
            .drop("_block", "_prev"))


def gap_sessions(df: DataFrame, by: list[str], ts: str, gap_seconds: float,
                 tiebreak: list[str], bucket_seconds: int = 3600) -> DataFrame:
    """Session number of each row: a new session starts after a silence over ``gap_seconds``.

    Rows are ordered by ``ts`` within ``by``; time buckets bound every window.
    """
    bucket_us = bucket_seconds * 1_000_000
    gap_us = int(gap_seconds * 1_000_000)
    b = (df.withColumn("_us", F.unix_micros(F.col(ts)))
         .withColumn("_bucket", F.floor(F.col("_us") / F.lit(bucket_us))))
    keys = [*by, "_bucket"]
    bstat = b.groupBy(*keys).agg(F.max("_us").alias("_bmax"))
    prev_bucket = bstat.select(*keys, F.lag("_bmax").over(Window.partitionBy(*by).orderBy("_bucket")).alias("_pb"))
    rows = _join_on(b, prev_bucket, keys)
    within = Window.partitionBy(*keys).orderBy("_us", *tiebreak)
    prev = F.coalesce(F.lag("_us").over(within), F.col("_pb"))
    rows = rows.withColumn("_start", (prev.isNull() | (F.col("_us") - prev > gap_us)).cast("long"))
    rows = rows.withColumn("_within", F.sum("_start").over(within.rowsBetween(Window.unboundedPreceding, 0)))
    starts = rows.groupBy(*keys).agg(F.sum("_start").alias("_s"))
    base = starts.select(*keys, F.coalesce(F.sum("_s").over(
        Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_base"))
    return (_join_on(rows, base, keys)
            .withColumn("session", F.col("_base") + F.col("_within"))
            .drop("_us", "_bucket", "_pb", "_start", "_within", "_base"))


def running_sum(df: DataFrame, by: list[str], ts: str, tiebreak: list[str], value: str, name: str,
                bucket_seconds: int = 3600) -> DataFrame:
    """Sum of ``value`` over the group's rows up to this one, ordered by ``ts`` and ``tiebreak``.

    Time buckets bound every row-level window.
    """
    b = df.withColumn("_bucket", F.floor(F.unix_micros(F.col(ts)) / F.lit(bucket_seconds * 1_000_000)))
    keys = [*by, "_bucket"]
    before = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    bases = (b.groupBy(*keys).agg(F.sum(value).alias("_s"))
             .select(*keys, F.coalesce(F.sum("_s").over(before), F.lit(0)).alias("_base")))
    within = Window.partitionBy(*keys).orderBy(ts, *tiebreak).rowsBetween(Window.unboundedPreceding, 0)
    return (_join_on(b, bases, keys).withColumn(name, F.col("_base") + F.sum(value).over(within))
            .drop("_bucket", "_base"))


def running_last(df: DataFrame, by: list[str], ts: str, tiebreak: list[str], value: str, name: str,
                 bucket_seconds: int = 3600) -> DataFrame:
    """The latest ``value`` that is not null up to this row of its group, ordered by ``ts`` and ``tiebreak``.

    "The last one that is set" combines block by block, so time buckets bound
    every row-level window.
    """
    b = df.withColumn("_bucket", F.floor(F.unix_micros(F.col(ts)) / F.lit(bucket_seconds * 1_000_000)))
    keys = [*by, "_bucket"]
    before = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    # No filter before the aggregation: a bucket without values still takes over the earlier ones.
    latest = F.max_by(value, F.when(F.col(value).isNotNull(), F.struct(ts, *tiebreak)))
    bases = (b.groupBy(*keys).agg(latest.alias("_l"))
             .select(*keys, F.last("_l", ignorenulls=True).over(before).alias("_base")))
    within = Window.partitionBy(*keys).orderBy(ts, *tiebreak).rowsBetween(Window.unboundedPreceding, 0)
    return (_join_on(b, bases, keys)
            .withColumn(name, F.coalesce(F.last(value, ignorenulls=True).over(within), F.col("_base")))
            .drop("_bucket", "_base"))


def ranked_running(df: DataFrame, by: list[str], order: list, flag, partitions: int | None = None) -> DataFrame:
    """Rank in the group order and the running sum of ``flag``, without one task per group.

    ``order`` must be a total order within each group.  Rows are range
    partitioned on (group, order), so a large group spans many tasks; per
    task and group counts form a small table whose running sums give each
    task's starting rank and sum, and row-level windows stay inside one task.
    Adds ``rank`` (from 1) and ``running``.
    """
    flags = [flag] if isinstance(flag, str) else list(flag)
    names = ["running"] if isinstance(flag, str) else [f"running_{f}" for f in flags]
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    r = df.repartitionByRange(n, *by, *order).withColumn("_pid", F.spark_partition_id())
    keys = ["_pid", *by]
    per = r.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), *[F.sum(f).alias(f"_s{k}") for k, f in enumerate(flags)])
    before = Window.partitionBy(*by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    starts = per.select(*keys, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_r0"),
                        *[F.coalesce(F.sum(f"_s{k}").over(before), F.lit(0)).alias(f"_s0{k}") for k in range(len(flags))])
    within = Window.partitionBy(*keys).orderBy(*order)
    upto = within.rowsBetween(Window.unboundedPreceding, 0)
    # One row per (task, group): at most tasks + groups rows.
    out = _join_on(r, F.broadcast(starts), keys).withColumn("rank", F.col("_r0") + F.row_number().over(within))
    for k, (f, name) in enumerate(zip(flags, names)):
        out = out.withColumn(name, F.col(f"_s0{k}") + F.sum(f).over(upto))
    return out.drop("_r0", *[f"_s0{k}" for k in range(len(flags))])


def suffix_max(df: DataFrame, by: list[str], reversed_order: list, value, name) -> DataFrame:
    """Largest ``value`` at this row or later in the group order, for rows from ``ranked_running``.

    ``reversed_order`` is the group order reversed; the row-level pass is a
    running maximum inside one task, the rest comes from later tasks.
    """
    values = [value] if isinstance(value, str) else list(value)
    names = [name] if isinstance(name, str) else list(name)
    keys = ["_pid", *by]
    per = df.groupBy(*keys).agg(*[F.max(v).alias(f"_m{k}") for k, v in enumerate(values)])
    later = Window.partitionBy(*by).orderBy(F.col("_pid").desc()).rowsBetween(Window.unboundedPreceding, -1)
    tail = per.select(*keys, *[F.max(f"_m{k}").over(later).alias(f"_later{k}") for k in range(len(values))])
    within = Window.partitionBy(*keys).orderBy(*reversed_order).rowsBetween(Window.unboundedPreceding, 0)
    out = _join_on(df, F.broadcast(tail), keys)
    for k, (v, nm) in enumerate(zip(values, names)):
        out = out.withColumn(nm, F.greatest(F.max(v).over(within), F.col(f"_later{k}")))
    return out.drop(*[f"_later{k}" for k in range(len(values))])
