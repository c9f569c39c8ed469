"""Which beginnings conversations share, and what sharing them would save.

Every distinct sequence of first turns is a node of a trie.  Totals of a
subtree are found by time-forward processing: nodes are sorted by reverse level
order, so children come before their parent, and each node sends its totals to
its parent through a priority queue that spills to shared storage.

The trie is cut into shards, subtrees of bounded size that are processed side
by side.  Nodes too large for a shard lie above all shard roots.  They are
processed last, in the same way, from the summed totals of the shard roots.

Turns are known by 128-bit digests from the start, so no text is shuffled.
The key of a node combines the digests of its turns and their positions; the
combination (exclusive or) lets a long conversation be cut into blocks.
"""

from __future__ import annotations

import hashlib
import heapq
import pickle
import uuid
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.llm.tables import file_system, new_folder, written

BLOCK = 4096              # turn numbers per block of a conversation
SHARD_TURNS = 1 << 17     # turns below a node, over all conversations, that fit into a shard
HELD_MESSAGES = 200_000   # messages a queue keeps in memory
ID_RANGE = 1 << 16        # conversation ids joined to text at once
NODE = ["depth", "key1", "key2"]

Address = tuple[int, int, int]   # negative depth and key: in the order of processing


class MessageQueue:
    """Priority queue of (address, message); the surplus lies in sorted files."""

    def __init__(self, folder: str, held: int = HELD_MESSAGES):
        self.folder, self.held = folder, held
        self.heap: list = []
        self.runs: list = []   # (next entry, number, further entries) of each file

    def send(self, address: Address, message: tuple) -> None:
        heapq.heappush(self.heap, (address, message))
        if len(self.heap) > self.held:
            entries = self.stored(sorted(self.heap))
            self.heap = []
            heapq.heappush(self.runs, (next(entries), uuid.uuid4().int, entries))

    def stored(self, entries: list) -> Iterator[tuple]:
        """Writes the entries at once and reads them back in parts."""
        files, path = file_system(f"{self.folder}/{uuid.uuid4().hex}")
        files.create_dir(path.rpartition("/")[0], recursive=True)
        step = max(1, self.held // 100)
        with files.open_output_stream(path) as out:
            for start in range(0, len(entries), step):
                pickle.dump(entries[start:start + step], out)
        size = len(entries)
        del entries

        def read() -> Iterator[tuple]:
            with files.open_input_stream(path) as source:
                for _ in range(0, size, step):
                    yield from pickle.load(source)
            files.delete_file(path)
        return read()

    def receive(self, address: Address) -> Iterator[tuple]:
        """Takes out all messages for the address, which must be the first one left."""
        while True:
            from_run = self.runs and (not self.heap or self.runs[0][0] < self.heap[0])
            if from_run:
                entry, number, entries = self.runs[0]
            elif self.heap:
                entry = self.heap[0]
            else:
                return
            if entry[0] != address:
                return
            if from_run:
                following = next(entries, None)
                if following is None:
                    heapq.heappop(self.runs)
                else:
                    heapq.heapreplace(self.runs, (following, number, entries))
            else:
                heapq.heappop(self.heap)
            yield entry[1]


TOTALS = ("conv_id long, depth long, n_convs long, n_children long, n_leaves long, "
          "saved_tokens long, ends_sha256 string")
RESULT = f"{TOTALS}, parent_conv_id long, parent1 long, parent2 long"


def forward(nodes: Iterable[tuple], queue: MessageQueue) -> Iterator[tuple]:
    """Rows of RESULT for nodes in reverse level order.

    A node is (address, parent's address, whether the parent is among the
    nodes, own totals as in TOTALS).  Totals without children count no leaf.
    A row appears once its parent is known; the key of a parent that is not
    among the nodes is given instead of its conversation.
    """
    for address, parent, inside, totals in nodes:
        conv_id, depth, n_convs, children, leaves, saved, ends = totals
        for child in queue.receive(address):
            children += 1
            leaves += child[4]
            saved += child[5]
            yield *child, conv_id, None, None
        totals = (conv_id, depth, n_convs, children, leaves or 1, saved, ends)
        if inside:
            queue.send(parent, totals)
        else:
            yield *totals, None, *parent[1:]


def batches_of(rows: Iterator[tuple], schema: str, size: int = 20_000) -> Iterator[pa.RecordBatch]:
    kinds = {"long": pa.int64(), "string": pa.string()}
    fields = [f.split() for f in schema.split(", ")]
    held: list = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, kinds[k]) for c, (_, k) in zip(zip(*held), fields)], names=[n for n, _ in fields])
            held = []
    if held:
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, kinds[k]) for c, (_, k) in zip(zip(*held), fields)], names=[n for n, _ in fields])


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns))


def prefixes(turns: DataFrame) -> DataFrame:
    """One row per turn: the node it leads to (``depth``, ``key1``, ``key2``), the
    parent's key, the bytes of its text and the number of turns after it (``left``)."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    rows = written(turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn",
        F.coalesce(F.floor(F.col("turn") / BLOCK), F.lit(-1 << 62)).alias("block"),
        F.xxhash64(F.lit(1), role, text).alias("a"), F.xxhash64(F.lit(2), role, text).alias("b"),
        F.octet_length(text).cast("long").alias("bytes")), "turn-digests")

    part = ["conv_id", "block"]
    conversation = Window.partitionBy("conv_id")
    earlier = conversation.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy(*part).agg(F.count(F.lit(1)).alias("n")).select(
        *part, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
        F.sum("n").over(conversation).alias("total"), F.count(F.lit(1)).over(conversation).alias("blocks"))
    order = Window.partitionBy(*part).orderBy(F.col("turn").asc_nulls_first(), "a", "b")
    placed = (rows.join(sizes, part).withColumn("depth", F.col("before") + F.row_number().over(order))
              .withColumn("a", F.xxhash64("depth", "a")).withColumn("b", F.xxhash64("depth", "b")))

    # Only conversations of several blocks need what their earlier blocks add up to.
    bases = placed.where("blocks > 1").groupBy(*part).agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
    bases = bases.select(*part, F.bit_xor("a").over(earlier).alias("base1"), F.bit_xor("b").over(earlier).alias("base2"))
    upto = Window.partitionBy(*part).orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    key = lambda c, base: F.bit_xor(c).over(upto).bitwiseXOR(F.coalesce(base, F.lit(0)))
    return placed.join(bases, part, "left").select(
        "conv_id", "depth", key("a", "base1").alias("key1"), key("b", "base2").alias("key2"), "a", "b", "bytes",
        (F.col("total") - F.col("depth")).alias("left")).select(
        "conv_id", *NODE, F.col("key1").bitwiseXOR(F.col("a")).alias("parent1"),
        F.col("key2").bitwiseXOR(F.col("b")).alias("parent2"), "bytes", "left")


def inside_shards(rows: DataFrame, large: DataFrame, folder: str) -> DataFrame:
    """Finished rows of all nodes that are not ``large``."""
    small = rows.join(large, NODE, "left_anti")
    roots = small.groupBy("conv_id").agg(F.min(F.struct(*NODE)).alias("root")).select(
        "conv_id", F.col("root.key1").alias("root1"), F.col("root.key2").alias("root2"))
    shards = (small.join(roots, "conv_id").repartition("root1", "root2")
              .sortWithinPartitions("root1", "root2", F.desc("depth"), "key1", "key2", "conv_id")
              .select("root1", "root2", "depth", "key1", "key2", "parent1", "parent2", "bytes", "conv_id", "left"))

    def nodes(members: Iterator[tuple]) -> Iterator[tuple]:
        for (root1, root2, depth, key1, key2, *parent, size), group in groupby(members, lambda m: m[:8]):
            first, n, ends = None, 0, hashlib.sha256()
            comma = b""
            for *_, conv_id, left in group:
                first, n = (conv_id if first is None else first), n + 1
                if not left:
                    ends.update(b"%s%d" % (comma, conv_id))
                    comma = b","
            yield ((-depth, key1, key2), (1 - depth, *parent), (key1, key2) != (root1, root2),
                   (first, depth, n, 0, 0, (n - 1) * size, ends.hexdigest()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from batches_of(forward(nodes(rows_of(batches)), MessageQueue(folder)), RESULT)

    return shards.mapInArrow(run, RESULT)


def ends_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending conversation ids per node, joined by commas.

    Ids become text range by range, so the last step reads a few long pieces
    of a node where very many conversations end.
    """
    pieces = (ends.groupBy(*NODE, F.floor(F.col("conv_id") / ID_RANGE).alias("range"))
              .agg(F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def digests() -> Iterator[tuple]:
            for node, group in groupby(rows_of(batches), lambda r: r[:3]):
                digest = hashlib.sha256(next(group)[3].encode())
                for *_, ids in group:
                    digest.update(b"," + ids.encode())
                yield *node, digest.hexdigest()
        yield from batches_of(digests(), "depth long, key1 long, key2 long, ends string")

    return (pieces.repartition(*NODE).sortWithinPartitions(*NODE, "range").select(*NODE, "ids")
            .mapInArrow(run, "depth long, key1 long, key2 long, ends string"))


def build(turns: DataFrame, conversations: DataFrame | None = None,
          shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row per distinct sequence of first turns (role and text), the empty one included.

    ``turns`` has conv_id, turn, role and text.  A conversation's turns are
    ordered by ``turn``, null first; turns of equal number in an order that
    depends on their content alone.  A null role or text counts as empty, and
    equal rows are separate turns.  Rows without conv_id belong to no
    conversation.  ``conversations`` may name conversations without turns.

    Returned per node: its smallest conversation and depth, the parent's smallest
    conversation, the number of conversations that begin so, children, leaves
    below it, the bytes saved in its subtree if shared turns were stored or
    processed once, and a digest of the conversations that end there.
    """
    ids = turns.select("conv_id") if conversations is None else conversations.select("conv_id")
    ids = ids.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct()
    rows = written(prefixes(turns), "prefixes")
    folder = new_folder(turns.sparkSession, "messages")

    large = written(
        rows.groupBy(*NODE).agg(
            F.first("parent1").alias("parent1"), F.first("parent2").alias("parent2"),
            F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"),
            F.first("bytes").alias("bytes"), F.sum(F.col("left") + 1).alias("turns"))
        .where(F.col("turns") > shard_turns).drop("turns"), "large-nodes")
    small = written(inside_shards(rows, large.select(*NODE), folder), "shards")

    zero = F.lit(0).cast("long")
    root = [zero.alias(c) for c in (*NODE, "parent1", "parent2")]
    top = large.unionByName(
        ids.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"))
        .where("n_convs > 0").select(*root, "conv_id", "n_convs", zero.alias("bytes")))
    roots = small.where("parent1 is not null")
    sums = roots.groupBy((F.col("depth") - 1).alias("depth"), F.col("parent1").alias("key1"),
                         F.col("parent2").alias("key2")).agg(
        F.count(F.lit(1)).alias("n_children"), F.sum("n_leaves").alias("n_leaves"),
        F.sum("saved_tokens").alias("saved_tokens"))
    silent = ids.join(rows.where("depth = 1").select("conv_id"), "conv_id", "left_anti").select(*root[:3], "conv_id")
    ends = ends_digests(rows.where("left = 0").join(large.select(*NODE), NODE, "left_semi")
                        .select(*NODE, "conv_id").unionByName(silent))
    sums = top.join(sums, NODE, "left").join(ends, NODE, "left").select(
        *NODE, "parent1", "parent2", "conv_id", "n_convs",
        *(F.coalesce(c, zero).alias(c) for c in ("n_children", "n_leaves")),
        (F.coalesce("saved_tokens", zero) + (F.col("n_convs") - 1) * F.col("bytes")).alias("saved_tokens"),
        F.coalesce("ends", F.sha2(F.lit(""), 256)).alias("ends"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nodes = (((-depth, *key), (1 - depth, *parent), depth > 0, (conv_id, depth, *totals))
                 for depth, *rest in rows_of(batches)
                 for key, parent, (conv_id, *totals) in [(rest[:2], rest[2:4], rest[4:])])
        yield from batches_of(forward(nodes, MessageQueue(folder)), RESULT)

    above = sums.repartition(1).sortWithinPartitions(F.desc("depth"), "key1", "key2").mapInArrow(run, RESULT)
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    parents = top.select((F.col("depth") + 1).alias("depth"), F.col("key1").alias("parent1"),
                         F.col("key2").alias("parent2"), F.col("conv_id").alias("parent"))
    attached = roots.join(parents, ["depth", "parent1", "parent2"]).withColumn("parent_conv_id", F.col("parent"))
    return (small.where("parent1 is null").select(*columns).unionByName(attached.select(*columns))
            .unionByName(above.select(*columns)))
