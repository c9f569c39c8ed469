"""Joins documents that share most of their word n-grams.

Two texts are linked when the Jaccard similarity of their sets of five-word
shingles is at least 0.8.  Texts with equal sets form a class, and only one of
each class is compared.  MinHash values that agree in a whole band make a
candidate pair.  Its other values are compared step by step, and the pair is
dropped as soon as the posterior probability that its similarity reaches the
threshold falls below a tolerance.  Pairs that remain join texts to groups, and
inside each group the similarity is computed exactly.

Pairs never become rows.  Buckets and groups of any size are cut into blocks,
every two blocks meet in a task of bounded size, and what leaves it is one row
per text.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.llm import hashing
from roadwatch.llm.components import components, roots
from roadwatch.llm.tables import table, written

WORDS = 5
THRESHOLD = 0.8
BANDS, ROWS = 24, 4        # misses a pair at the threshold three times in a million
TOLERANCE = 1e-4           # probability below which a candidate is dropped
STEP = 16                  # MinHash values compared before each decision
BLOCK_TEXTS = 512
BLOCK_BYTES = 8 << 20
BATCH_BYTES = 1 << 20
_SEEDS = np.random.default_rng(3).integers(1, 1 << 62, BANDS * ROWS, dtype=np.uint64) * 2 + 1


def shingle_sets(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, end to end, and where each set
    starts.  Words are split at white space, A-Z lower-cased.  A text of one to
    four words is one shingle; a text without words has none."""
    data, starts = hashing.join_texts(texts, lower=True)
    begin, end = hashing.words(data)
    words = hashing.span_hashes(hashing.byte_sums(data), begin, end)
    firsts = np.searchsorted(begin, starts)
    counts = np.diff(firsts)
    shingles = np.where(counts > 0, np.maximum(counts - WORDS + 1, 1), 0)
    owner = np.repeat(np.arange(len(texts)), shingles)
    first = np.arange(shingles.sum()) - np.repeat(np.cumsum(shingles) - shingles, shingles)
    first += firsts[owner]
    last = np.minimum(first + WORDS, firsts[owner + 1])
    hashes = hashing.span_hashes(hashing.prefix_sums(words), first, last)
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    fresh = np.ones(len(hashes), dtype=bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[fresh], np.searchsorted(owner[fresh], np.arange(len(texts) + 1))


def signatures(documents: DataFrame) -> DataFrame:
    """Per row with doc_id and text: a hash of the text, size and digest of its
    shingle set, and the set's MinHash values as 16-bit numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in hashing.slices(batch, 1, BATCH_BYTES):
                sets, starts = shingle_sets(part.column(1).to_pylist())
                full = np.flatnonzero(np.diff(starts))
                values = np.zeros((part.num_rows, BANDS * ROWS), dtype="<u2")
                for k, seed in enumerate(_SEEDS):
                    if len(full):
                        low = np.minimum.reduceat(sets * seed, starts[full])
                        values[full, k] = hashing.mix(low) >> np.uint64(48)
                digests = [hashlib.blake2b(sets[a:b].tobytes(), digest_size=16).digest()
                           for a, b in zip(starts[:-1], starts[1:])]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(2), pa.array(np.diff(starts)), pa.array(digests, pa.binary()),
                     pa.array([v.tobytes() for v in values], pa.binary())],
                    names=["doc_id", "text_hash", "shingles", "digest", "signature"])

    return _keyed(documents).mapInArrow(
        run, "doc_id long, text_hash long, shingles long, digest binary, signature binary")


def _keyed(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("doc_id").cast("long"), "text",
                            F.xxhash64("text").alias("text_hash"))


@lru_cache(maxsize=1)
def needed_matches() -> dict[int, int]:
    """After n compared values: the fewest equal ones that keep a pair.

    With a uniform prior, similarity given m equal values of n has a beta
    distribution, summed here over a fine grid."""
    grid = (np.arange(2000) + 0.5) / 2000
    needed = {}
    for n in range(STEP, BANDS * ROWS + 1, STEP):
        for m in range(n + 1):
            density = np.exp(m * np.log(grid) + (n - m) * np.log(1 - grid)
                             - (m or 1) * math.log(max(m, 1) / n)
                             - (n - m or 1) * math.log(max(n - m, 1) / n))
            if density[grid >= THRESHOLD].sum() >= TOLERANCE * density.sum():
                needed[n] = m
                break
    return needed


def likely_pairs(values: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which candidate pairs are still likely links when all values are compared."""
    alive, equal = np.arange(len(a)), np.zeros(len(a), dtype=np.int64)
    for n, least in needed_matches().items():
        step = slice(n - STEP, n)
        equal = equal + (values[a[alive], step] == values[b[alive], step]).sum(axis=1)
        alive, equal = alive[equal >= least], equal[equal >= least]
    return alive


def in_blocks(members: DataFrame, key: str, sizes: DataFrame) -> DataFrame:
    """Sends each member to the tasks in which its block meets another.

    ``sizes`` has the number of blocks per key.  Adds ``block``, ``pair`` (the
    task) and ``split``, which tells that two different blocks meet there.
    """
    return (members.join(sizes, key)
            .withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
            .withColumn("split", F.col("block") != F.col("other"))
            .withColumn("pair", F.greatest("block", "other") * F.col("blocks")
                        + F.least("block", "other")))


def by_group(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.Table]:
    """Tables of whole groups (equal first two columns) of rows sorted by group."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) < least:
            continue
        rows = pa.Table.from_batches(held)
        group = group_numbers(rows)
        last = int(np.searchsorted(group, group[-1]))
        if last:
            yield rows.slice(0, last)
            held = rows.slice(last).combine_chunks().to_batches()
    if held:
        yield pa.Table.from_batches(held)


def group_numbers(rows: pa.Table) -> np.ndarray:
    keys = np.stack([rows.column(k).to_numpy() for k in (0, 1)])
    return np.concatenate([[0], np.cumsum((keys[:, 1:] != keys[:, :-1]).any(axis=0))])


def candidate_links(batches: Iterator[pa.RecordBatch], kind: str = "<u2",
                    alike: Callable = likely_pairs) -> Iterator[pa.RecordBatch]:
    """Links each text of a bucket to the smallest text it is joined with there.

    ``alike`` picks the pairs to link by their signatures, arrays of type ``kind``.
    """
    for rows in by_group(batches, 4096):
        group = group_numbers(rows)
        ids, block = rows.column("id").to_numpy(), rows.column("block").to_numpy()
        values = np.frombuffer(b"".join(rows.column("signature").to_pylist()),
                               dtype=kind).reshape(len(ids), -1)
        split = rows.column("split").to_numpy(zero_copy_only=False)
        found, at, distance = [], np.arange(len(ids)), 0
        while len(at):
            distance += 1
            at = at[at + distance < len(ids)]
            at = at[group[at + distance] == group[at]]
            # In a task of two blocks, pairs inside one of them are left to its own task.
            crossing = at[~split[at] | (block[at] != block[at + distance])]
            kept = crossing[alike(values, crossing, crossing + distance)]
            found.append((kept, kept + distance))
        a, b = (np.concatenate(side) for side in zip(*found))
        root = roots(len(ids), a, b)
        moved = root != np.arange(len(ids))
        yield pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(ids[root[moved]])],
                                         names=["a", "b"])


def intersections(sets: list[np.ndarray]) -> np.ndarray:
    """Exact number of common shingles of every two sets, as products of 0/1 matrices."""
    every = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, holders = np.unique(every, return_inverse=True, return_counts=True)
    shared = holders > 1
    number = np.cumsum(shared) - 1
    kept = shared[column]
    column, owner = number[column[kept]], owner[kept]
    common = np.zeros((len(sets), len(sets)), dtype=np.float64)
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    for low in range(0, int(shared.sum()), 2048):
        a, b = np.searchsorted(column, [low, low + 2048])
        has = np.zeros((len(sets), 2048), dtype=np.float32)
        has[owner[a:b], column[a:b] - low] = 1
        common += has @ has.T
    return common


def exact_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts each text's links in its task, and joins it to the smallest linked text."""
    for rows in by_group(batches, 1):
        group = group_numbers(rows)
        for start, end in zip(*(np.searchsorted(group, np.arange(group[-1] + 1), side)
                                for side in ("left", "right"))):
            part = rows.slice(start, end - start)
            ids, block = part.column("id").to_numpy(), part.column("block").to_numpy()
            flat, starts = shingle_sets(part.column("text").to_pylist())
            sets = [flat[a:b] for a, b in zip(starts[:-1], starts[1:])]
            common = intersections(sets)
            sizes = np.diff(starts)
            linked = common >= THRESHOLD * (sizes[:, None] + sizes - common) - 1e-9
            np.fill_diagonal(linked, False)
            if part.column("split")[0].as_py():
                linked &= block[:, None] != block
            root = roots(len(ids), *np.nonzero(linked))
            copies = part.column("copies").to_numpy()
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids), pa.array(ids[root]), pa.array(linked.sum(axis=1)),
                 pa.array((linked * copies).sum(axis=1))], names=["a", "b", "texts", "documents"])


def join_similar(documents: DataFrame) -> DataFrame:
    """One row per document: ``class_id`` and ``n_links``.

    Documents connected by links share the class_id, the smallest doc_id among
    them.  ``n_links`` counts the other documents linked to this one, copies
    included.  Texts without words are linked to nothing and keep their own id, as
    do rows without doc_id.  Repeated rows count as copies of each other, and
    different texts under one doc_id as one document.
    """
    prints = written(signatures(documents), "signatures")
    texts = written(
        prints.where("shingles > 0 and doc_id is not null").groupBy("digest")
        .agg(F.min(F.struct(F.col("doc_id").alias("id"), "text_hash")).alias("first"),
             F.count(F.lit(1)).alias("copies"), F.first("signature").alias("signature"))
        .select("digest", "first.*", "copies", "signature"), "distinct-texts")
    bands = texts.select("id", F.explode(F.array(*[
        F.xxhash64(F.lit(k), F.substring("signature", 2 * ROWS * k + 1, 2 * ROWS))
        for k in range(BANDS)])).alias("bucket"))
    buckets = (bands.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
               .select("bucket", F.ceil(F.col("n") / BLOCK_TEXTS).alias("blocks")))
    candidates = (in_blocks(bands, "bucket", buckets).join(texts.select("id", "signature"), "id"))
    linked = components(tasks(candidates, "bucket", ["signature"], candidate_links,
                               "a long, b long"))

    whole = linked.unionByName(linked.select(F.col("component").alias("id"), "component").distinct())
    members = written(
        whole.join(texts.select("id", "text_hash", "copies"), "id")
        .join(_keyed(documents).withColumnRenamed("doc_id", "id"), ["id", "text_hash"])
        .dropDuplicates(["id", "text_hash"]), "group-texts")
    groups = members.groupBy("component").agg(F.greatest(
        F.ceil(F.count(F.lit(1)) / BLOCK_TEXTS),
        F.ceil(F.sum(F.octet_length("text")) / BLOCK_BYTES)).alias("blocks"))
    exact = written(tasks(in_blocks(members, "component", groups), "component",
                           ["copies", "text"], exact_links,
                           "a long, b long, texts long, documents long"), "exact-links")
    counts = exact.groupBy(F.col("a").alias("id")).agg(F.sum("documents").alias("documents"))
    classes = (texts.select("digest", "id", "copies").join(counts, "id", "left")
               .join(components(exact), "id", "left")
               .select("digest", F.coalesce("component", "id").alias("class_id"),
                       (F.col("copies") - 1 + F.coalesce("documents", F.lit(0))).alias("n_links")))
    return (prints.withColumn("digest", F.when(F.expr("shingles > 0 and doc_id is not null"),
                                               F.col("digest")))
            .join(classes, "digest", "left")
            .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"),
                    F.coalesce("n_links", F.lit(0)).alias("n_links")))


def tasks(members: DataFrame, key: str, columns: list[str], run: Callable,
           schema: str) -> DataFrame:
    return (members.select(key, "pair", "id", "block", "split", *columns)
            .repartition(key, "pair").sortWithinPartitions(key, "pair").mapInArrow(run, schema))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return join_similar(table(spark, root, "documents"))
