"""Connected components of a graph given as a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.tables import written


def components(links: DataFrame) -> DataFrame:
    """For links (a, b) in any direction: ``id`` and ``component``, its smallest member.

    Every member but the smallest is listed.  Each round hangs the neighbours of
    a node under the smallest of them, first the larger ones, then the smaller
    ones, until each component is a star.  No round gathers a node's links: the
    smallest neighbour is an aggregate, joined back to the links.
    """
    links = written(_down(links.select("a", "b")), "links")
    state = _digest(links)
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low"))
        larger = (both.join(low, "a").where("b > a")
                  .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())
        low = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = written(_down(smaller.unionByName(low.withColumnRenamed("low", "b"))), "links")
        before, state = state, _digest(links)
        if state == before:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component"))


def _down(links: DataFrame) -> DataFrame:
    return (links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
            .distinct())


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def roots(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest member of each node's component, for links between nodes 0 to size-1."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new
