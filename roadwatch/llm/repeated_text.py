"""Removes long passages that occur more than once anywhere in a corpus.

A byte goes when it lies in a string of LENGTH bytes that also starts somewhere
else.  Every such string contains an anchor: the position, among all runs of
GRAM bytes in it, whose hash is smallest.  Equal strings have equal anchors, so
only surroundings of anchors with equal runs can match, and anchors are few (one
in about 170 bytes).

Surroundings that are equal as a whole are settled by counting.  Where they
differ, the suffixes that start at the anchor are sorted, and so are the texts
before it, read backwards.  The sort compares two suffixes by their common
extension, found by binary search over prefix hashes and verified byte by byte.
Neighbours in both orders then tell how far each surrounding agrees with
another one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.llm import hashing
from roadwatch.llm.similarity_join import by_group, group_numbers
from roadwatch.llm.tables import table, written

LENGTH = 400
GRAM = 64
BEFORE = LENGTH - GRAM     # most bytes before the anchor in a string that contains its run
MARK = 16                  # prefix hashes are kept for every so many bytes
SORTED_TOGETHER = 20_000   # surroundings of one anchor run sorted in one task
BATCH_BYTES = 1 << 20
_POSITION = np.uint64((1 << 31) - 1)  # no text in a column is longer


def find_anchors(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Text number, position, bytes before and after (up to BEFORE and LENGTH),
    hash of the run and hash of the surroundings, for every anchor."""
    sums = hashing.byte_sums(data)
    ends = starts[1:] - 1  # without the line break
    counts = np.maximum(ends - starts[:-1] - LENGTH + 1, 0)
    if not counts.sum():
        return tuple(np.zeros(0, np.int64) for _ in range(4)) + (np.zeros(0, np.uint64),) * 2
    first = np.arange(len(data) - GRAM + 1)
    order = ((sums[GRAM:] - sums[:-GRAM]) * hashing.powers(hashing.INVERSE, len(first))
             * np.uint64(0xD6E8FEB86659FD93))
    low = order & ~_POSITION | first.astype(np.uint64)  # of equal runs the first one
    width, span = 1, BEFORE + 1
    while 2 * width <= span:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    low = np.minimum(low[:len(low) - (span - width)], low[span - width:])
    text = np.repeat(np.arange(len(counts)), counts)
    window = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + starts[text]
    at = hashing.distinct(low[window] & _POSITION).astype(np.int64)
    text = np.searchsorted(starts, at, side="right") - 1
    before = np.minimum(at - starts[text], BEFORE)
    after = np.minimum(ends[text] - at, LENGTH)
    return (text, at - starts[text], before, after, hashing.span_hashes(sums, at, at + GRAM),
            hashing.span_hashes(sums, at - before, at + after) + before.astype(np.uint64))


def anchors(documents: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in hashing.slices(batch, 2, BATCH_BYTES):
                text, at, before, after, gram, around = find_anchors(
                    *hashing.join_texts(part.column(2).to_pylist()))
                owner = pa.array(text)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(owner), part.column(1).take(owner), pa.array(at),
                     pa.array(before), pa.array(after), pa.array(gram.view(np.int64)),
                     pa.array(around.view(np.int64))],
                    names=["doc_id", "text_hash", "at", "before", "after", "gram", "around"])

    return documents.mapInArrow(run, "doc_id long, text_hash long, at long, before long, "
                                     "after long, gram long, around long")


def surroundings(places: DataFrame, documents: DataFrame) -> DataFrame:
    """Adds the bytes ``left`` (backwards) and ``right`` of the anchor to (gram,
    around, copies, doc_id, text_hash, at, before, after)."""
    by_text = places.groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct(
        "gram", "around", "copies", "at", "before", "after")).alias("places"))
    kinds = "gram long, around long, copies long, left binary, right binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                text = batch.column(0)[k].as_py().encode("utf-8", "replace")
                rows = batch.column(1)[k].as_py()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[c] for r in rows], pa.int64())
                     for c in ("gram", "around", "copies")]
                    + [pa.array([text[r["at"] - r["before"]:r["at"]][::-1] for r in rows],
                                pa.binary()),
                       pa.array([text[r["at"]:r["at"] + r["after"]] for r in rows], pa.binary())],
                    names=["gram", "around", "copies", "left", "right"])

    same = [F.col(f"p.{c}").eqNullSafe(F.col(f"d.{c}")) for c in ("doc_id", "text_hash")]
    return (by_text.alias("p").join(documents.alias("d"), same)
            .select("d.text", "p.places").mapInArrow(run, kinds).dropDuplicates(["gram", "around"]))


class Suffix:
    """Bytes with hashes of their prefixes, compared by common extension."""

    __slots__ = ("text", "marks")

    def __init__(self, text: bytes, marks: list[int]):
        self.text, self.marks = text, marks

    def common(self, other: Suffix) -> int:
        """Number of equal bytes at the beginning."""
        a, b = self.text, other.text
        low, high = 0, min(len(a), len(b)) // MARK
        while low < high:
            middle = (low + high + 1) // 2
            if self.marks[middle] == other.marks[middle]:
                low = middle
            else:
                high = middle - 1
        n = low * MARK
        if a[:n] != b[:n]:  # different bytes with equal hashes
            n = 0
        while a[n:n + 1] == b[n:n + 1] and n < len(a):
            n += 1
        return n

    def __lt__(self, other: Suffix) -> bool:
        n = self.common(other)
        return self.text[n:n + 1] < other.text[n:n + 1]


def suffixes(texts: list[bytes], width: int) -> list[Suffix]:
    padded = np.frombuffer(b"".join(t.ljust(width, b"\0") for t in texts), dtype=np.uint8)
    codes = hashing.BYTE_CODES[padded.reshape(len(texts), width)] * hashing.powers(
        hashing.BASE, width)
    marks = np.cumsum(codes, axis=1)[:, MARK - 1::MARK]
    return [Suffix(t, [0, *m]) for t, m in zip(texts, marks.tolist())]


def sort_order(found: list[Suffix]) -> tuple[np.ndarray, np.ndarray]:
    """Order of the suffixes, and how much each has in common with the one before it."""
    order = sorted(range(len(found)), key=found.__getitem__)
    common = [0, *(found[a].common(found[b]) for a, b in zip(order, order[1:]))]
    return np.array(order), np.array(common)


def extents(left: list[Suffix], right: list[Suffix]) -> tuple[np.ndarray, np.ndarray]:
    """How far each surrounding is covered by strings that another one holds too.

    A string with k bytes before the anchor is shared by those that agree on k
    bytes to the left and LENGTH - k to the right: neighbours in both orders.  The
    answer can only change where k meets a common extension, so these are tried."""
    by_left, common_left = sort_order(left)
    by_right, common_right = sort_order(right)
    before, after = np.zeros(len(left), np.int64), np.zeros(len(left), np.int64)
    tries = np.concatenate([common_left[1:], LENGTH - common_right[1:]])
    for k in np.unique(np.clip(tries, 0, BEFORE)):
        run = np.zeros((2, len(left)), dtype=np.int64)
        run[0, by_left] = np.cumsum(common_left < k)
        run[1, by_right] = np.cumsum(common_right < LENGTH - k)
        _, same, sizes = np.unique(run[0] * (len(left) + 1) + run[1], return_inverse=True,
                                   return_counts=True)
        shared = sizes[same] > 1
        before[shared] = np.maximum(before[shared], k)
        after[shared] = np.maximum(after[shared], LENGTH - k)
    return before, after


def compare_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Extents of surroundings that arrive sorted by anchor run."""
    for rows in by_group(batches, 2048):
        # Surroundings that occur several times stand in the order twice.
        twice = np.repeat(np.arange(rows.num_rows), np.minimum(rows.column("copies").to_numpy(), 2))
        group = group_numbers(rows)[twice]
        left = suffixes(rows.column("left").to_pylist(), BEFORE)
        right = suffixes(rows.column("right").to_pylist(), LENGTH)
        before, after = np.zeros(rows.num_rows, np.int64), np.zeros(rows.num_rows, np.int64)
        cuts = np.flatnonzero(np.diff(group, prepend=-1, append=-1))
        for start, end in zip(cuts[:-1], cuts[1:]):
            members = twice[start:end]
            b, a = extents([left[m] for m in members], [right[m] for m in members])
            before[members], after[members] = b, a
        yield pa.RecordBatch.from_arrays(
            [rows.column("gram").combine_chunks(), rows.column("around").combine_chunks(),
             pa.array(before), pa.array(after)], names=["gram", "around", "before", "after"])


def all_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash of every string of LENGTH bytes in each surrounding that holds the anchor run."""
    for batch in batches:
        for k in range(batch.num_rows):
            left = batch.column(3)[k].as_py()[::-1]
            data = np.frombuffer(left + batch.column(4)[k].as_py(), dtype=np.uint8)
            start = np.arange(len(data) - LENGTH + 1)
            hashes = hashing.span_hashes(hashing.byte_sums(data), start, start + LENGTH)
            same = lambda c: pa.array(np.full(len(start), batch.column(c)[k].as_py()))
            yield pa.RecordBatch.from_arrays(
                [same(0), same(1), same(2), pa.array(len(left) - start),
                 pa.array(hashes.view(np.int64))],
                names=["gram", "around", "copies", "before", "string"])


def compare_counted(texts: DataFrame) -> DataFrame:
    """The same extents by counting strings: for anchor runs with too many
    different surroundings to sort in one task.  Grows in proportion to them."""
    strings = texts.mapInArrow(all_strings, "gram long, around long, copies long, before long, "
                                            "string long")
    shared = (strings.groupBy("gram", "before", "string").agg(F.sum("copies").alias("n"))
              .where("n > 1").drop("n"))
    return (strings.join(shared, ["gram", "before", "string"]).groupBy("gram", "around")
            .agg(F.max("before").alias("before"), (LENGTH - F.min("before")).alias("after")))


def repeated_spans(documents: DataFrame) -> DataFrame:
    """For rows doc_id, text_hash, text: the spans to remove, per doc_id and text_hash."""
    places = written(anchors(documents), "anchors")
    around = places.groupBy("gram", "around").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(F.struct("doc_id", "text_hash", "at", "before", "after")).alias("place"))
    grams = (around.groupBy("gram").agg(F.count(F.lit(1)).alias("kinds"),
                                        F.sum("copies").alias("all")).where("`all` > 1"))
    matched = written(around.join(grams, "gram").select("gram", "around", "copies", "kinds",
                                                        "place.*"), "matched-anchors")
    settled = matched.where("kinds = 1").select("gram", "around", "before", "after")
    kinds = "gram long, around long, before long, after long"
    few = surroundings(matched.where(F.expr(f"kinds between 2 and {SORTED_TOGETHER}")), documents)
    few = (few.select("gram", F.lit(0).alias("part"), "around", "copies", "left", "right")
           .repartition("gram").sortWithinPartitions("gram").mapInArrow(compare_sorted, kinds))
    found = settled.unionByName(few)
    if not matched.where(F.col("kinds") > SORTED_TOGETHER).isEmpty():
        found = found.unionByName(compare_counted(surroundings(
            matched.where(F.col("kinds") > SORTED_TOGETHER), documents)))
    found = found.where(F.expr(f"before + after >= {LENGTH}"))
    return (places.drop("before", "after").join(found, ["gram", "around"])
            .groupBy("doc_id", "text_hash")
            .agg(F.collect_set(F.struct((F.col("at") - F.col("before")).alias("start"),
                                        (F.col("at") + F.col("after")).alias("end")))
                 .alias("spans")))


def remove_repeats(documents: DataFrame) -> DataFrame:
    """For rows doc_id and text: ``kept`` (the bytes left), ``n_bytes``,
    ``n_removed`` and ``n_spans`` (removed stretches), one row per input row.

    ``text`` is what is left as text, without characters of which only a part is.

    Null texts are empty.  A repeated row is a second place where its text
    occurs, so both lose all strings of LENGTH bytes.
    """
    keyed = documents.select(F.col("doc_id").cast("long"),
                             F.coalesce("text", F.lit("")).alias("text"))
    keyed = keyed.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for k in range(batch.num_rows):
                text = batch.column(1)[k].as_py().encode("utf-8", "replace")
                kept, done, removed, stretches = [], 0, 0, 0
                spans = batch.column(2)[k].as_py() or []
                for start, end in sorted((s["start"], s["end"]) for s in spans):
                    if start > done or not stretches:
                        kept.append(text[done:start])
                        stretches += 1
                        done = start
                    if end > done:
                        removed += end - done
                        done = end
                out.append((b"".join([*kept, text[done:]]), len(text), removed, stretches))
                if len(out) == 256 or k == batch.num_rows - 1:
                    kept, *counts = zip(*out)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(k + 1 - len(out), len(out)), pa.array(kept, pa.binary()),
                         *(pa.array(c, pa.int64()) for c in counts),
                         pa.array([b.decode("utf-8", "ignore") for b in kept], pa.string())],
                        names=["doc_id", "kept", "n_bytes", "n_removed", "n_spans", "text"])
                    out = []

    same = [F.col(f"d.{c}").eqNullSafe(F.col(f"s.{c}")) for c in ("doc_id", "text_hash")]
    return (keyed.alias("d").join(repeated_spans(keyed).alias("s"), same, "left")
            .select("d.doc_id", "d.text", "s.spans")
            .mapInArrow(run, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long, "
                             "text string"))


def remove_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the passages that occur twice."""
    return remove_repeats(table(spark, root, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), "text")
