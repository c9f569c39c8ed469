"""Fingerprints under which texts with few edits between them look alike.

A random walk reads a text: at every step it notes the character it stands on
and moves to the next one or stays, by a coin shared by all texts that depends
on the step and the character.  After an insertion or deletion two walks soon
fall into step again, so edit distance becomes Hamming distance between the
notes.  A fingerprint samples the notes at shared random steps, one hex digit
each, and the share of equal digits tells how alike two texts are.

Near copies are found among all texts: fingerprints that agree in a whole band of
digits are compared in full, and those alike enough are joined to classes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import accumulate
from operator import getitem, itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadwatch.llm.components import components
from roadwatch.llm.hashing import mix
from roadwatch.llm.similarity_join import BLOCK_TEXTS, candidate_links, in_blocks, tasks
from roadwatch.llm.tables import table, written

SAMPLES = 256
WALKS = 4             # each gives a quarter of the samples
BAND = 8
CLASSES = 32          # characters are told apart by 32 hash classes in the coins
PERIOD = 1 << 12      # after so many steps the coins repeat
HORIZON = 1 << 40     # longest walk in steps
NEAR = 0.8            # likeness of near copies
SIDE_BY_SIDE = 24     # texts of similar length that are walked together, at least
BATCH_CHARS = 3 << 20
# Number of equal hex digits in two bytes, by their exclusive or.
EQUAL_DIGITS = np.array([(x < 16) + (x % 16 == 0) for x in range(256)], dtype=np.uint8)


class Walker:
    """Independent walks: where one falls out of step after an edit, others do not."""

    def __init__(self, seed: int = 11):
        rng = np.random.default_rng(seed)
        coins = rng.integers(0, 2, (WALKS, PERIOD, CLASSES), dtype=np.uint8).astype(bool)
        coins[:, -1] = True
        # For each step and class: how many steps until the walk has moved on.
        steps = np.arange(PERIOD)[:, None]
        ahead = np.where(coins, steps, PERIOD)
        moves = np.minimum.accumulate(ahead[:, ::-1], axis=1)[:, ::-1] + 1 - steps
        self.moves = moves.astype(np.int32).ravel()
        # The same for one text: a state is a list of the states each class leads to, then its own step.
        self.states = [[[] for _ in range(PERIOD)] for _ in range(WALKS)]
        for states, jumps in zip(self.states, moves.tolist()):
            for step, jump in enumerate(jumps):
                states[step].extend([states[(step + j) % PERIOD] for j in jump])
                states[step].append(step)
        # Each sample's step for a walk of n steps is the one below n with the
        # smallest hash: equal for walks of similar length, uniform for all.
        # Only steps that beat all before them matter; gaps between them are
        # drawn directly, so that no table grows with the longest text.
        self.records = np.full((SAMPLES, 64), HORIZON, dtype=np.int64)
        self.records[:, 0] = 0
        for k in range(1, 64):
            last = self.records[:, k - 1]
            jump = np.ceil((last + 1) / rng.uniform(1e-9, 1, SAMPLES)).astype(np.int64)
            self.records[:, k] = np.minimum(np.maximum(jump, last + 1), HORIZON)
        self.salt = rng.integers(1, 1 << 62, SAMPLES, dtype=np.uint64)

    def walk(self, texts: list[np.ndarray], starts: np.ndarray) -> list[np.ndarray]:
        """Per text and walk (rows), the step at which it leaves each character.

        ``starts`` holds the first step of each walk (columns) for each text.
        Texts of similar length take each step together.
        """
        found: list = [None] * len(texts)
        classes = [(mix(t) & np.uint64(CLASSES - 1)).astype(np.uint8) for t in texts]
        sizes = np.array([len(t) for t in texts], dtype=np.int64)
        order = np.argsort(-sizes, kind="stable")
        while len(order):
            similar = order[:np.searchsorted(-sizes[order], -(sizes[order[0]] // 2), side="right")]
            order = order[len(similar):]
            if len(similar) < SIDE_BY_SIDE:
                for k in similar:
                    found[k] = self.walk_alone(classes[k], starts[k])
                continue
            table = np.zeros((sizes[similar[0]], len(similar)), dtype=np.int32)
            for column, k in enumerate(similar):
                table[:sizes[k], column] = classes[k]
            left = np.searchsorted(-sizes[similar], -np.arange(len(table)), side="left")
            # Walks of texts this short end long before 2**31 steps.
            at = np.ascontiguousarray(starts[similar].T.astype(np.int32))
            out = np.empty((len(table), WALKS, len(similar)), dtype=np.int32)
            base = np.arange(WALKS, dtype=np.int32)[:, None] * np.int32(PERIOD * CLASSES)
            for step, (row, n) in enumerate(zip(table, left.tolist())):
                now = at[:, :n]
                place = now & np.int32(PERIOD - 1)
                place *= np.int32(CLASSES)
                place += base
                place += row[:n]
                now += self.moves.take(place, mode="clip")
                out[step, :, :n] = now
            for column, k in enumerate(similar):
                found[k] = out[:sizes[k], :, column].T
        return found

    def walk_alone(self, classes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        leaves, data = np.zeros((WALKS, len(classes)), dtype=np.int64), classes.tobytes()
        for walk, (states, start) in enumerate(zip(self.states, starts.tolist())):
            path = accumulate(data, getitem, initial=states[start % PERIOD])
            moved = np.diff(np.fromiter(map(itemgetter(CLASSES), path), np.int64, len(classes) + 1))
            moved[moved <= 0] += PERIOD
            leaves[walk] = start + np.cumsum(moved)
        return leaves

    def sample(self, chars: np.ndarray, leaves: np.ndarray) -> str:
        if not len(chars):
            return "0" * SAMPLES
        own = np.arange(SAMPLES) // (SAMPLES // WALKS)   # the walk of each sample
        fits = (self.records < leaves[own, -1][:, None]).sum(axis=1) - 1
        steps = self.records[np.arange(SAMPLES), fits]
        at = np.concatenate([np.searchsorted(row, part, side="right")
                             for row, part in zip(leaves, steps.reshape(WALKS, -1))])
        notes = mix(chars[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + steps.astype(np.uint64) + self.salt)
        digits = (notes >> np.uint64(60)).astype(np.uint8)
        return (digits + np.where(digits < 10, 48, 87).astype(np.uint8)).tobytes().decode()


@lru_cache(maxsize=1)
def walker() -> Walker:
    return Walker()


def characters(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")


def likeness(a: str, b: str) -> float:
    """Share of equal samples, less what chance gives (1 in 16): 0 to 1."""
    equal = np.mean(np.frombuffer(a.encode(), np.uint8) == np.frombuffer(b.encode(), np.uint8))
    return max(0.0, (float(equal) * 16 - 1) / 15)


RESULT = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()),
                    ("edited_sha256", pa.binary()), ("fingerprint", pa.binary()),
                    ("edited_fingerprint", pa.binary()), ("near_edited", pa.float64()),
                    ("near_next", pa.float64()), ("edge", pa.int32()), ("text", pa.string())])
RESULT_COLUMNS = ("doc_id long, n_chars long, edited_sha256 binary, fingerprint binary, "
                  "edited_fingerprint binary, near_edited double, near_next double, "
                  "edge int, text string")


def compare(ids: list[int | None], texts: list[str]) -> list[tuple]:
    """A result row for each text but the last, which only follows the others."""
    w, chars = walker(), [characters(t) for t in texts]
    leaves = w.walk(chars, np.zeros((len(texts), WALKS), dtype=np.int64))
    prints = [w.sample(*text) for text in zip(chars, leaves)]
    taken = [len(c) // 2 for c in chars[:-1]]
    kept = [len(c) - n for c, n in zip(chars, taken)]
    # The walks over the kept part are the same; they go on from there.
    heads = [after[:n] for after, n in zip(chars[1:], taken)]
    starts = [own[:, n - 1] if n else np.zeros(WALKS, np.int64) for own, n in zip(leaves, kept)]
    ends = w.walk(heads, np.array(starts).reshape(-1, WALKS))
    found = []
    for k, (n, head, end) in enumerate(zip(kept, heads, ends)):
        edited = w.sample(np.concatenate([chars[k][:n], head]), np.concatenate([leaves[k][:, :n], end], axis=1))
        digest = hashlib.sha256((texts[k][:n] + texts[k + 1][:taken[k]]).encode("utf-8", "replace"))
        found.append((ids[k], len(chars[k]), digest.digest(), bytes.fromhex(prints[k]), bytes.fromhex(edited),
                      likeness(prints[k], edited), likeness(prints[k], prints[k + 1]), 0, None))
    return found


def compare_with_next(documents: DataFrame) -> DataFrame:
    """``compared`` with digests and fingerprints in hex digits."""
    return in_hex(compared(documents))


def in_hex(found: DataFrame) -> DataFrame:
    return found.withColumns({c: F.lower(F.hex(c)) for c in (
        "edited_sha256", "fingerprint", "edited_fingerprint")})


def compared(documents: DataFrame) -> DataFrame:
    """Fingerprints of every text and of its edited copy, for rows (doc_id, text).

    In the edited copy, the second half gives way to the beginning of the next
    document by id; the last document is followed by the first.  Rows with equal
    ids follow each other by text.  Texts are range partitioned once and compared
    in order; where two partitions meet, the two texts are set aside in the
    result table and compared afterwards (two rows a partition).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py() or ""
                if not ids:
                    yield rows([(doc_id, None, None, None, None, None, None, 1, text)])
                ids.append(doc_id)
                texts.append(text)
                size += len(text)
                if len(ids) > 1 and size >= BATCH_CHARS:
                    yield rows(compare(ids, texts))
                    ids, texts, size = ids[-1:], texts[-1:], len(text)
        if len(ids) > 1:
            yield rows(compare(ids, texts))
        if ids:
            yield rows([(ids[-1], None, None, None, None, None, None, 2, texts[-1])])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield rows(compare([row["doc_id"], None], [row["text"], row["following"]]))

    ordered = (documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    done = written(ordered.mapInArrow(run, RESULT_COLUMNS), "edit-fingerprints")
    # First (1) and last (2) text of each partition, in order: 1 2 1 2 ...
    edges = done.where("edge > 0").select("doc_id", "text", "edge")
    order = Window.partitionBy(F.lit(0)).orderBy(F.col("doc_id").asc_nulls_first(), "text", "edge")
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    pairs = (edges.withColumn("following", F.coalesce(F.lead("text").over(order),
                                                      F.first("text").over(whole)))
             .where("edge = 2").select("doc_id", "text", "following"))
    met = written(pairs.mapInArrow(meet, RESULT_COLUMNS), "edit-fingerprints")
    return done.where("edge = 0").unionByName(met).drop("edge", "text")


def rows(values: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(column, field.type) for column, field in zip(zip(*values), RESULT)],
        schema=RESULT)


def near_classes(prints: DataFrame, threshold: float = NEAR) -> DataFrame:
    """Adds ``class_id`` to rows with doc_id and a binary fingerprint.

    Texts that share a band of digits are candidates, and every two of them are
    compared over all samples, in blocks of bounded size.  Texts connected by a
    likeness of at least ``threshold`` share the class_id, the smallest doc_id
    among them.  Of two texts the walk that stayed in step best decides: an edit
    that throws one walk out of step for long hardly ever does so to all.
    """

    def alike(values: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        equal = EQUAL_DIGITS[values[a] ^ values[b]].reshape(len(a), WALKS, SAMPLES // WALKS // 2).sum(axis=2).max(axis=1)
        return np.flatnonzero((16 * equal / (SAMPLES // WALKS) - 1) / 15 >= threshold)

    texts = written(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
                    .select(F.xxhash64("fingerprint").alias("id"), "first",
                            F.col("fingerprint").alias("signature")), "distinct-fingerprints")
    # Dealt once, for counting and for joining; two digits are a byte.
    bands = texts.select("id", F.explode(F.array(*[
        F.xxhash64(F.lit(k), F.substring("signature", k + 1, BAND // 2))
        for k in range(0, SAMPLES // 2, BAND // 2)])).alias("bucket")).repartition("bucket")
    buckets = (bands.groupBy("bucket").agg(F.count("id").alias("n")).where("n > 1")
               .select("bucket", F.ceil(F.col("n") / BLOCK_TEXTS).alias("blocks")))
    candidates = in_blocks(bands, "bucket", buckets).join(texts.select("id", "signature"), "id")
    linked = components(tasks(candidates, "bucket", ["signature"],
                              partial(candidate_links, kind="u1", alike=alike), "a long, b long"))
    members = (texts.select("id", "first").join(linked, "id", "left")
               .select("id", "first", F.coalesce("component", "id").alias("component")))
    classes = (members.join(members.groupBy("component").agg(F.min("first").alias("class_id")),
                            "component").select("id", "class_id"))
    return (prints.withColumn("id", F.xxhash64("fingerprint")).join(classes, "id", "left")
            .select(*prints.columns, "class_id"))


def fingerprint_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents, how they react to a change of half the text,
    and the class of near copies that each document belongs to."""
    return in_hex(near_classes(compared(table(spark, root, "documents"))))
