"""Hard negatives for contrastive training: near rows of another label.

All rows are ordered along a Hilbert curve, so that rows close on the curve
are close in space, and stored as Parquet blocks of consecutive rows.  A zone
map keeps the smallest and largest component per dimension of each block.
Interval arithmetic on it bounds the inner product of an anchor with every row
of a block.  Each anchor looks for its positives first, and then, per
positive, in a window of scores below that positive's.  It reads a block only
if the bounds leave room for a row that would enter its results, the most
promising blocks first.

Anchors are a stated query set.  Neighbours on the curve are searched for
together, so a block read once serves all of them.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.tables import file_system, new_folder, written

SCALE = 256                # components are rounded down to steps of 1/256
LARGEST = 1 << 22          # larger steps are cut to this, so that scores fit 64 bits
CURVE_BITS = 4             # resolution of the curve per dimension
BLOCK_ROWS = 2048
ZONES = 4096               # zone maps handled at once
ANCHORS = 1024             # anchors searched for together
MIN_ANCHORS = 64           # fewer are not worth a task of their own


@dataclass(frozen=True)
class Rule:
    """``positives``: best rows of the anchor's label.  ``negatives``: best rows
    of other labels whose score is ``low`` to ``high`` percent of a positive's."""

    positives: int = 5
    negatives: int = 3
    low: int = 50
    high: int = 95


def steps(vectors: pa.Array, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """Vectors in whole steps, and which rows take part: those without null, NaN
    and infinite components.  Missing components at the end count as zero."""
    sizes = vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    flat = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)  # null becomes NaN
    row = np.repeat(np.arange(len(sizes)), sizes)
    whole = np.zeros((len(sizes), dimensions))
    whole[row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = flat
    sound = np.isfinite(whole).all(axis=1) & vectors.is_valid().to_numpy(zero_copy_only=False)
    with np.errstate(invalid="ignore", over="ignore"):
        whole = np.clip(np.floor(whole * SCALE), -LARGEST, LARGEST)
    return np.where(sound[:, None], whole, 0).astype(np.int32), sound


def curve(points: np.ndarray, largest: int) -> list[bytes]:
    """Position of each point on the Hilbert curve through all dimensions.

    Skilling's transform turns coordinates into the position's bits, one
    plane of bits over all dimensions after the other.
    """
    side = 1 << CURVE_BITS
    x = ((points.astype(np.int64) + largest) * side // (2 * largest + 1)).astype(np.uint8).T.copy()
    if not len(x):
        return [b""] * len(points)
    q = side >> 1
    while q > 1:
        low = np.uint8(q - 1)
        for i in range(len(x)):
            high = (x[i] & q) > 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(high, low, swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for bit in range(CURVE_BITS - 1, 0, -1):
        flip ^= np.where((x[-1] >> bit) & 1, np.uint8((1 << bit) - 1), 0).astype(np.uint8)
    x ^= flip
    planes = [np.packbits((x >> bit) & 1, axis=0) for bit in range(CURVE_BITS - 1, -1, -1)]
    return [p.tobytes() for p in np.ascontiguousarray(np.concatenate(planes).T)]


def place(rows: DataFrame, dimensions: int, largest: int) -> DataFrame:
    """Columns id, label, vector (in steps, 32-bit) and ``position`` on the curve."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points, sound = steps(batch.column("vector"), dimensions)
            kept = pa.array(np.flatnonzero(sound))
            points = points[sound]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(kept), batch.column("label").take(kept),
                 batch.column("anchor").take(kept),
                 pa.array([p.tobytes() for p in points], pa.binary()),
                 pa.array(curve(points, largest), pa.binary())],
                names=["id", "label", "anchor", "vector", "position"])

    return rows.mapInArrow(run, "id long, label long, anchor boolean, vector binary, position binary")


def vectors_of(column: pa.Array, dimensions: int) -> np.ndarray:
    data = b"".join(column.to_pylist())
    return np.frombuffer(data, dtype=np.int32).reshape(len(column), dimensions)


def store_blocks(placed: DataFrame, dimensions: int, partitions: int) -> DataFrame:
    """Writes the blocks, one file a task and one row group a block; returns
    their zone maps: file, row group, ``low`` and ``high`` per dimension."""
    folder = new_folder(placed.sparkSession, "candidate-blocks")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uri = f"{folder}/{uuid.uuid4().hex}.parquet"
        files, path = file_system(uri)
        files.create_dir(path.rpartition("/")[0], recursive=True)
        writer, low, high = None, [], []
        for table in blocks(batches):
            if writer is None:
                writer = pq.ParquetWriter(path, table.schema, filesystem=files, compression="zstd")
            writer.write_table(table, row_group_size=BLOCK_ROWS)
            points = vectors_of(table.column("vector"), dimensions)
            low.append(points.min(axis=0).tobytes())
            high.append(points.max(axis=0).tobytes())
        if writer is not None:
            writer.close()
            yield pa.RecordBatch.from_arrays(
                [pa.array([uri] * len(low)), pa.array(np.arange(len(low), dtype=np.int32)),
                 pa.array(low, pa.binary()), pa.array(high, pa.binary())],
                names=["file", "block", "low", "high"])

    ordered = (placed.select("position", "id", "label", "vector")
               .repartitionByRange(partitions, "position", "id").sortWithinPartitions("position", "id"))
    return ordered.select("id", "label", "vector").mapInArrow(
        run, "file string, block int, low binary, high binary")


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The same rows in tables of BLOCK_ROWS; the last one may be shorter."""
    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += batch.num_rows
        while n >= BLOCK_ROWS:
            table = pa.Table.from_batches(held)
            yield table.slice(0, BLOCK_ROWS)
            rest = table.slice(BLOCK_ROWS)
            held, n = rest.to_batches(), rest.num_rows
    if n:
        yield pa.Table.from_batches(held)


class Best:
    """The best rows found so far for many lists: highest score first, ties by smaller id."""

    def __init__(self, lists: int, size: int):
        self.size = size
        self.scores = np.full((lists, size), np.iinfo(np.int64).min)
        self.ids = np.full((lists, size), np.iinfo(np.int64).max)
        self.found = np.zeros((lists, size), dtype=bool)

    def floor(self) -> np.ndarray:
        """Score that a further row must reach to enter each list."""
        return self.scores[:, -1]

    def add(self, lists: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        touched = np.unique(lists)
        held = self.found[touched]
        owner = np.concatenate([lists, np.repeat(touched, self.size)[held.ravel()]])
        scores = np.concatenate([scores, self.scores[touched][held]])
        ids = np.concatenate([ids, self.ids[touched][held]])
        order = np.lexsort((ids, -scores, owner))
        owner, scores, ids = owner[order], scores[order], ids[order]
        rank = np.arange(len(owner)) - np.searchsorted(owner, owner)
        kept = rank < self.size
        at = owner[kept], rank[kept]
        self.scores[at], self.ids[at], self.found[at] = scores[kept], ids[kept], True


class Search:
    """Finds the results of a group of anchors in the stored blocks."""

    def __init__(self, zones: str, dimensions: int, largest: int):
        self.zones, self.dimensions = zones, dimensions
        bound = dimensions * largest * largest
        # The smallest type in which all sums are exact whole numbers.
        self.kind = np.float32 if bound < 1 << 24 else np.float64 if bound < 1 << 53 else np.int64

    def visit(self, anchors: np.ndarray, floor, ceiling: np.ndarray) -> Iterator[tuple]:
        """Ids, labels and scores of each block that may hold a score from
        ``floor()`` (asked anew for each block) to ``ceiling`` for some anchor."""
        anchors = anchors.astype(self.kind)
        above, below = np.maximum(anchors, 0), np.minimum(anchors, 0)
        files, inner = file_system(self.zones)
        for path in sorted(f.path for f in files.get_file_info(FileSelector(inner))
                           if f.path.endswith(".parquet")):
            for zones in pq.ParquetFile(path, filesystem=files).iter_batches(ZONES):
                low = vectors_of(zones.column("low"), self.dimensions).astype(self.kind).T
                high = vectors_of(zones.column("high"), self.dimensions).astype(self.kind).T
                most, least = above @ high + below @ low, above @ low + below @ high
                possible = least <= ceiling[:, None]
                for k in np.argsort(-most.max(axis=0), kind="stable"):
                    if (possible[:, k] & (most[:, k] >= floor())).any():
                        yield self.read(zones.column("file")[k].as_py(), zones.column("block")[k].as_py(),
                                        anchors)

    def read(self, uri: str, block: int, anchors: np.ndarray) -> tuple:
        files, path = file_system(uri)
        with pq.ParquetFile(path, filesystem=files) as stored:
            rows = stored.read_row_group(block)
        points = vectors_of(rows.column("vector"), self.dimensions).astype(self.kind)
        return (rows.column("id").to_numpy(), rows.column("label").to_numpy(),
                (anchors @ points.T).astype(np.int64))

    def mine(self, ids: np.ndarray, labels: np.ndarray, anchors: np.ndarray, rule: Rule) -> list:
        n = len(ids)
        positives = Best(n, rule.positives)
        anything = np.full(n, np.inf)
        for others, kinds, scores in self.visit(anchors, positives.floor, anything):
            fits = ((scores >= positives.floor()[:, None]) & (kinds == labels[:, None])
                    & (others != ids[:, None]))
            anchor, row = np.nonzero(fits)
            positives.add(anchor, scores[anchor, row], others[row])

        # One window of scores per anchor and positive.
        owner, place = np.nonzero(positives.found)
        score = positives.scores[owner, place]
        lowest = -(-rule.low * score // 100)
        highest = rule.high * score // 100
        negatives = Best(len(owner), rule.negatives)
        first = np.searchsorted(owner, np.arange(n))
        has = np.diff(np.append(first, len(owner))) > 0
        if not has.any():
            return []

        def floor() -> np.ndarray:
            need = np.maximum(lowest, negatives.floor()).astype(float)
            result = np.full(n, np.inf)
            result[has] = np.minimum.reduceat(need, first[has])
            return result

        ceiling = np.full(n, -np.inf)
        ceiling[has] = np.maximum.reduceat(highest, first[has])
        for others, kinds, scores in self.visit(anchors, floor, ceiling):
            differs = kinds != labels[:, None]
            need = np.maximum(lowest, negatives.floor())
            for rank in range(rule.positives):
                window = np.flatnonzero(place == rank)
                of = owner[window]
                fits = ((scores[of] >= need[window, None]) & (scores[of] <= highest[window, None])
                        & differs[of])
                at, row = np.nonzero(fits)
                negatives.add(window[at], scores[of[at], row], others[row])
        window, rank = np.nonzero(negatives.found)
        return [ids[owner[window]], positives.ids[owner, place][window], rank + 1,
                negatives.ids[window, rank], score[window], negatives.scores[window, rank]]


RESULT = ("anchor_id long, positive_id long, rank int, negative_id long, positive_score long, "
          "negative_score long")


def mine(rows: DataFrame, id_column: str, vector_column: str, label_column: str, anchors: Column,
         rule: Rule = Rule()) -> DataFrame:
    """Hard negatives for every row that the condition ``anchors`` selects.

    A score is the inner product of two vectors in whole steps.  Per anchor and
    positive, up to ``rule.negatives`` rows, ranked from 1.  Rows without id,
    label or vector, or with a null, NaN or infinite component, take no part.
    Shorter vectors count as filled up with zeros.  Rows that share an id are
    separate rows, but never each other's positives.  Labels are whole numbers.
    """
    spark = rows.sparkSession
    rows = rows.select(
        F.col(f"`{id_column}`").cast("long").alias("id"), F.col(f"`{label_column}`").cast("long").alias("label"),
        F.coalesce(anchors, F.lit(False)).alias("anchor"), F.col(f"`{vector_column}`").alias("vector"),
    ).where("id is not null and label is not null and vector is not null")
    finite = F.filter(F.col("vector").cast("array<double>"), lambda x: F.abs(x) < float("inf"))
    sizes = rows.select(
        F.size("vector").alias("size"), "anchor",
        F.greatest(F.array_max(finite), -F.array_min(finite)).alias("largest"),
    ).agg(F.max("size"), F.max("largest"), F.count(F.lit(1)), F.count_if("anchor")).first()
    dimensions, largest = sizes[0] or 0, min(math.ceil((sizes[1] or 0) * SCALE) + 1, LARGEST)
    cores = spark.sparkContext.defaultParallelism
    placed = written(place(rows, dimensions, largest), "curve-positions")
    files = max(1, min(cores, sizes[2] // BLOCK_ROWS), sizes[2] // (256 * BLOCK_ROWS))
    zones = written(store_blocks(placed, dimensions, files), "zone-maps").inputFiles()
    if not zones:
        return spark.createDataFrame([], RESULT)
    search = Search(zones[0].rpartition("/")[0], dimensions, largest)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches):
            found = search.mine(group.column("id").to_numpy(), group.column("label").to_numpy(),
                                vectors_of(group.column("vector"), dimensions), rule)
            if found:
                found[2] = found[2].astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in found],
                                                 names=[f.split()[0] for f in RESULT.split(", ")])

    tasks = max(1, min(cores, sizes[3] // MIN_ANCHORS), sizes[3] // ANCHORS)
    return (placed.where("anchor").repartitionByRange(tasks, "position", "id")
            .sortWithinPartitions("position", "id").select("id", "label", "vector").mapInArrow(run, RESULT))


def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    held, n = [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, ANCHORS):
            part = batch.slice(start, ANCHORS)
            if n + part.num_rows > ANCHORS:
                yield pa.Table.from_batches(held)
                held, n = [], 0
            held.append(part)
            n += part.num_rows
    if held:
        yield pa.Table.from_batches(held)
