"""Interpolated modified Kneser-Ney language model over words.

Spark counts n-grams by their 64-bit hash, split by hash range, so a frequent
n-gram costs one entry per task.  Each range is stored as sorted arrays in
shared storage.  Workers memory-map these arrays, so all tasks of a machine
share one copy, and look up the n-grams of a whole batch in sorted order.

Lower orders need the number of different words before an n-gram.  A longer
n-gram that occurs c times adds 1/c at each occurrence, so these numbers are
sums over the text as well, and n-grams need not be stored with their parts.

``score_corpus`` learns from a corpus and scores it without such tables, which
outgrow the memory of a worker.  It deals all trigrams out by their middle word,
so a task has both the contexts and the shorter n-grams of its trigrams at hand.
"""

from __future__ import annotations

import io
import math
import mmap
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.llm import hashing
from roadwatch.llm.tables import file_system, mounted_path, new_folder, table, written

ORDER = 3                  # words of the longest n-gram
RANGE_BYTES = 16 << 20     # training text per hash range
MIN_RANGES = 24
BATCH_BYTES = 1 << 20      # text handled at once in a task
HELD_BYTES = 48 << 20      # counts a task gathers before it hands them on
SLICE = 1_000_000          # a middle word with more trigrams is dealt to several tasks
WORD_BLOCK = 1 << 20       # words per stored array of the numbers of words before them
END = np.uint64(0x5E0E)    # hash of the token after each text
BEGIN = np.uint64(0xBE61)  # stands before it
STEP = np.uint64(0xD1B54A32D192ED03)


def grams(texts: list[str | None], order: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Hashes of the n-grams that end at each token, per length, and the first
    token of each text.  A-Z are lower-cased; tokens are words and one end."""
    data, starts = hashing.join_texts(texts, lower=True)
    begin, end = hashing.words(data)
    words = hashing.span_hashes(hashing.byte_sums(data), begin, end)
    firsts = np.searchsorted(begin, starts)
    tokens = np.insert(words, firsts[1:], END)
    firsts = firsts + np.arange(len(firsts))
    lengths = [tokens]
    for _ in range(1, order):
        lengths.append(hashing.mix(contexts(lengths[-1], firsts) * STEP + tokens))
    return lengths, firsts


def contexts(shorter: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Hash of what stands before each token: the n-gram that ends one earlier."""
    before = np.roll(shorter, 1)
    before[firsts[:-1]] = BEGIN
    return before


def pack(values: np.ndarray) -> bytes:
    """Bytes ordered by significance.  In sorted keys and small numbers the high
    bytes hardly change, and Spark's compression then removes them."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T).tobytes()


def unpack(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(data, dtype=np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


@dataclass(frozen=True)
class Range:
    """One stored hash range: ``path``-0.npy holds the keys, -1.npy and on the columns."""

    first: int
    path: str
    size: int                         # number of keys


@dataclass(frozen=True)
class Table:
    """Sorted arrays by hash range, with sums over all entries."""

    ranges: tuple[Range, ...]
    entries: float
    total: float                      # of the first column
    seen: tuple[float, ...]           # entries whose first column is 1, 2, 3 and 4
    frequent: tuple[tuple[int, float], ...] = ()  # place and first column, if above SLICE

    def discounts(self) -> np.ndarray:
        return discounts(self.seen)

    def find(self, keys: np.ndarray, columns: int, places: bool = False) -> np.ndarray:
        """Columns of each key; zeros for keys that are not in the table.

        With ``places`` a last row tells which key of the whole table it is, from 1.
        """
        found = np.zeros((columns + places, len(keys)))
        passed = np.cumsum([1, *(r.size for r in self.ranges)])
        order = np.argsort(keys)
        keys = keys[order]
        cuts = np.searchsorted(keys, np.array([r.first for r in self.ranges], dtype=np.uint64))
        for k, low, high, place in zip(self.ranges, cuts, [*cuts[1:], len(keys)], passed):
            if low < high:
                stored = [array(f"{k.path}-{c}.npy") for c in range(columns + 1)]
                at = np.searchsorted(stored[0], keys[low:high])
                at[at == len(stored[0])] = 0
                hit = stored[0][at] == keys[low:high]
                for column, values in zip(found, stored[1:]):
                    column[order[low:high]] = np.where(hit, values[at], 0)
                if places:
                    found[-1, order[low:high]] = np.where(hit, place + at, 0)
                for mapped in stored:
                    if isinstance(mapped.base, mmap.mmap):  # its pages stay in the machine's file cache
                        mapped.base.madvise(mmap.MADV_DONTNEED)
        return found


def discounts(seen: Iterable[float]) -> np.ndarray:
    """What is taken off counts of 1, 2 and 3 or more, from how many entries count
    1, 2, 3 and 4; index 0 is for unseen."""
    n1, n2, n3, n4 = seen
    y = n1 / (n1 + 2 * n2) if n1 and n2 else 0.5
    steps = [1 - 2 * y * n2 / n1 if n1 else 0.5, 2 - 3 * y * n3 / n2 if n2 else 1.0,
             3 - 4 * y * n4 / n3 if n3 else 1.5]
    return np.array([0.0, *(min(max(d, 0.1), k + 0.9) for k, d in enumerate(steps))])


@lru_cache(maxsize=1 << 14)
def array(uri: str) -> np.ndarray:
    """A stored array: mapped from mounted storage, read into memory from any other."""
    path = mounted_path(uri)
    if path:
        return np.load(path, mmap_mode="r")
    files, inner = file_system(uri)
    with files.open_input_stream(inner, compression=None) as source:
        return np.load(io.BytesIO(source.read()))


def save(uri: str, values: np.ndarray) -> None:
    files, inner = file_system(uri)
    files.create_dir(inner.rpartition("/")[0], recursive=True)
    with files.open_output_stream(inner, compression=None) as out:
        np.lib.format.write_array(out, values)


def smallest(counts: np.ndarray) -> np.ndarray:
    """Whole numbers in the smallest type that holds them all."""
    return counts.astype(np.min_scalar_type(int(counts.max(initial=0))))


def gather(texts: DataFrame, ranges: int, columns: int, keyed, finish, purpose: str) -> Table:
    """Sums columns by key over all texts and stores the result as a table.

    ``keyed`` turns a list of texts into (keys, columns); ``finish`` turns the
    summed columns of a range into those to store, the first one being a count.
    """
    shift = np.uint64(64 - int(math.log2(ranges)))
    folder = new_folder(texts.sparkSession, purpose)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def flush() -> pa.RecordBatch:
            keys, *sums = hashing.summed(*(np.concatenate(c) for c in zip(*held)))
            held.clear()
            part = (keys >> shift).astype(np.int64)
            cuts = np.flatnonzero(np.diff(part, prepend=-1, append=ranges))
            pieces = list(zip(cuts[:-1], cuts[1:]))
            return pa.RecordBatch.from_arrays(
                [pa.array([int(part[a]) for a, _ in pieces], pa.int32()),
                 pa.array([pack(keys[a:b]) for a, b in pieces], pa.binary()),
                 pa.array([[pack(s[a:b]) for s in sums] for a, b in pieces],
                          pa.list_(pa.binary()))], names=["part", "keys", "sums"])

        for batch in batches:
            for piece in hashing.slices(batch, 0, BATCH_BYTES):
                keys, sums = keyed(piece.column(0).to_pylist())
                held.append(hashing.summed(keys, *sums))
                size += 8 * (columns + 1) * len(held[-1][0])
                if size >= HELD_BYTES:
                    yield flush()
                    size = 0
        if size:
            yield flush()

    def store(part: pa.Table) -> pa.Table:
        pieces = part.to_pylist()
        keys = np.concatenate([unpack(p["keys"], np.uint64) for p in pieces])
        sums = [np.concatenate([unpack(p["sums"][k], np.float64) for p in pieces])
                for k in range(columns)]
        first = pieces[0]["part"]
        del pieces
        keys, *sums = hashing.summed(keys, *sums)
        sums = [np.rint(s) for s in sums]
        kept = finish(sums)
        path = f"{folder}/{uuid.uuid4().hex}"
        for k, column in enumerate((keys, *kept)):
            save(f"{path}-{k}.npy", column)
        seen = [float((kept[0] == k).sum()) for k in (1, 2, 3, 4)]
        often = np.flatnonzero(kept[0] > SLICE)
        return pa.table({"first": [str(first << int(shift))], "path": [path], "size": [len(keys)],
                         "often": pa.array([often.tolist()], pa.list_(pa.int64())),
                         "times": pa.array([kept[0][often].tolist()], pa.list_(pa.float64())),
                         "entries": [float((kept[0] > 0).sum())],
                         "total": [float(sums[0].sum())], "seen": [seen]})

    parts = written(
        texts.mapInArrow(spread, "part int, keys binary, sums array<binary>").groupBy("part")
        .applyInArrow(store, "first string, path string, size long, often array<long>, "
                             "times array<double>, entries double, total double, "
                             "seen array<double>"), purpose)
    rows = sorted(parts.collect(), key=lambda r: int(r.first))  # one small row a range
    passed = np.cumsum([1, *(r.size for r in rows)]).tolist()
    return Table(tuple(Range(int(r.first), r.path, r.size) for r in rows),
                 sum(r.entries for r in rows), sum(r.total for r in rows),
                 tuple(sum(r.seen[k] for r in rows) for k in range(4)),
                 tuple((start + k, n) for r, start in zip(rows, passed) for k, n in zip(r.often, r.times)))


@dataclass(frozen=True)
class Model:
    """``words``: plain counts of tokens.  ``shorter``: for the n-grams of each
    length below the longest, how many words precede them, and as contexts the
    weight left for shorter n-grams and their total.  ``longest``: plain counts."""

    words: Table
    shorter: tuple[Table, ...]
    longest: Table

    def score(self, texts: list[str | None]) -> dict[str, np.ndarray]:
        """Per text: tokens, known tokens, and its log10 probability under plain
        counts with one added (``base_score``) and under the model (``score``)."""
        lengths, firsts = grams(texts, len(self.shorter) + 1)
        plain = self.words.find(lengths[0], 1)[0]
        known, tokens = self.words.entries, self.words.total
        base = np.log10((plain + 1) / (tokens + known + 1))

        unigrams = self.shorter[0]
        off = unigrams.discounts()
        n1, n2 = unigrams.seen[:2]
        left = off[1] * n1 + off[2] * n2 + off[3] * (unigrams.entries - n1 - n2)
        stats = unigrams.find(lengths[0], 3)
        chance = 1 / (known + 1)
        if unigrams.total:
            chance = (taken_off(stats[0], off) + left * chance) / unigrams.total
        for k, ending in enumerate(lengths[1:]):
            before = np.roll(stats, 1, axis=1)
            before[:, firsts[:-1]] = self.shorter[k].find(np.array([BEGIN]), 3)
            last = k + 2 == len(lengths)
            stats = (self.longest if last else self.shorter[k + 1]).find(ending, 1 if last else 3)
            off = (self.longest if last else self.shorter[k + 1]).discounts()
            seen = taken_off(stats[0], off) / np.maximum(before[2], 1) + before[1] * chance
            chance = np.where(before[2] > 0, seen, chance)
        total = lambda x: np.add.reduceat(x, firsts[:-1]) if len(texts) else x[:0]
        return {"n_tokens": np.diff(firsts), "n_known": total((plain > 0).astype(np.int64)),
                "base_score": total(base), "score": total(np.log10(chance) + 0 * base)}


def spared(counts: np.ndarray, discounts: np.ndarray) -> np.ndarray:
    return discounts[np.minimum(counts, 3).astype(np.int64)]


def taken_off(counts: np.ndarray, discounts: np.ndarray) -> np.ndarray:
    return np.maximum(counts - spared(counts, discounts), 0)


def range_count(texts: DataFrame) -> int:
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return 1 << math.ceil(math.log2(max(MIN_RANGES, size / RANGE_BYTES)))


def counted(texts: DataFrame, ranges: int, length: int) -> Table:
    """How often each n-gram of this length occurs."""
    def keyed(batch: list) -> tuple:
        keys = grams(batch, length)[0][-1]
        return keys, [np.ones(len(keys))]
    return gather(texts, ranges, 1, keyed, lambda sums: [smallest(sums[0])], "ngrams")


def train(texts: DataFrame, order: int = ORDER) -> Model:
    """Learns from a DataFrame with the one column ``text``; null counts as empty."""
    ranges = range_count(texts)
    counts = [counted(texts, ranges, k + 1) for k in range(order)]
    longer, shorter = counts[-1], []
    for length in range(order, 1, -1):
        shorter.insert(0, _shorten(texts, ranges, length, counts[length - 1], longer))
        longer = shorter[0]
    return Model(counts[0], tuple(shorter), counts[-1])


def _shorten(texts: DataFrame, ranges: int, length: int, plain: Table, adjusted: Table) -> Table:
    """Table of the n-grams one word shorter, from those of a given length."""
    off = adjusted.discounts()

    def keyed(batch: list) -> tuple:
        lengths, firsts = grams(batch, length)
        share = 1 / plain.find(lengths[-1], 1)[0]
        count = adjusted.find(lengths[-1], 1)[0] if adjusted is not plain else np.rint(1 / share)
        none = np.zeros(len(share))
        as_ending = [share, none, none, none, none]
        as_context = [none, share * (count == 1), share * (count == 2), share * (count > 2),
                      share * count]
        return (np.concatenate([lengths[-2], contexts(lengths[-2], firsts)]),
                [np.concatenate(pair) for pair in zip(as_ending, as_context)])

    def finish(sums: list[np.ndarray]) -> list[np.ndarray]:
        preceding, n1, n2, n3, total = sums
        left = (off[1] * n1 + off[2] * n2 + off[3] * n3) / np.maximum(total, 1)
        return [smallest(preceding), left.astype(np.float32), smallest(total)]

    return gather(texts, ranges, 5, keyed, finish, "ngram-contexts")


def score_texts(texts: DataFrame, model: Model) -> DataFrame:
    """Scores rows with a column ``text``, which the scores replace.

    A null text counts as empty: its only token is the end.  Perplexity is
    ``pow(10, -score / n_tokens)``.
    """
    kept = [c for c in texts.columns if c != "text"]
    kinds = {"n_tokens": "long", "n_known": "long", "base_score": "double", "score": "double"}
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in texts.schema if f.name != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in hashing.slices(batch, len(kept), BATCH_BYTES):
                scores = model.score(part.column(len(kept)).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], *(pa.array(scores[k]) for k in kinds)],
                    names=[*kept, *kinds])

    return texts.select(*kept, "text").mapInArrow(
        run, ", ".join([*fields, *(f"{k} {v}" for k, v in kinds.items())]))


def squeezed(values: np.ndarray) -> bytes:
    """32-bit numbers, compressed by bytes of equal significance."""
    planes = np.ascontiguousarray(values.astype(np.uint32).view(np.uint8).reshape(-1, 4).T)
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def expanded(data: bytes, size: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 4 * size, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(4, -1).T).view(np.uint32).ravel()


def joined(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Two 32-bit numbers as one."""
    return high.astype(np.uint64) << np.uint64(32) | low.astype(np.uint64)


def grouped(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorting order, the number of the group at each sorted place, and where groups start."""
    order = np.argsort(keys)
    keys = keys[order]
    new = np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)]
    return order, np.cumsum(new) - 1, np.flatnonzero(new)


def seen_times(counts: np.ndarray) -> list[float]:
    return [float((counts == k).sum()) for k in (1, 2, 3, 4)]


@dataclass(frozen=True)
class Trigrams:
    """Deals the trigrams of texts to parts by their middle word.

    Words are numbered by their place in ``words``; 0 is a word not learned.  A
    frequent middle word is cut into slices by one of its neighbours.
    """

    words: Table
    parts: int

    def slices(self) -> tuple[np.ndarray, np.ndarray]:
        words = [(0, self.parts), *((k, math.ceil(n / SLICE)) for k, n in self.words.frequent)]
        return tuple(np.array(c, np.uint64) for c in zip(*words))

    def deal(self, texts: DataFrame, scored: bool):
        """Rows of (part, chunk, docs, size, columns, facts) for ``texts`` of (..., held_out, text).

        To be ``scored``, trigrams carry their document, and one row a chunk has
        the other columns of its documents with their plain counts.
        """
        begin = sum(r.size for r in self.words.ranges) + 1
        known, tokens = self.words.entries, self.words.total
        often, slices = self.slices()
        kept = texts.columns[:-1]

        def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held, facts, docs, size = [], [], 0, 0

            def flush() -> pa.RecordBatch:
                columns = [np.concatenate(c) for c in zip(*held)]
                middle = columns[1].astype(np.uint64)
                at = np.minimum(np.searchsorted(often, middle), len(often) - 1)
                count = np.where(often[at] == middle, slices[at], np.uint64(1))
                part = hashing.mix(middle * STEP + hashing.mix(columns[0 if scored else 2]) % count)
                order, _, _ = grouped(joined(part % np.uint64(self.parts), middle))
                part = (part % np.uint64(self.parts))[order].astype(np.int64)
                columns = [c[order] for c in columns]
                cuts = np.flatnonzero(np.diff(part, prepend=-1, append=self.parts))
                chunk = uuid.uuid4().hex
                rows = [{"part": int(part[a]), "chunk": chunk, "docs": docs, "size": int(b - a),
                         "columns": [squeezed(c[a:b]) for c in columns], "facts": None}
                        for a, b in zip(cuts[:-1], cuts[1:])]
                if scored:
                    sink = pa.BufferOutputStream()
                    with pa.ipc.new_stream(sink, facts[0].schema) as out:
                        for f in facts:
                            out.write_batch(f)
                    rows[0]["facts"] = sink.getvalue().to_pybytes()
                return pa.RecordBatch.from_pylist(rows, schema=pa.schema(
                    [("part", pa.int32()), ("chunk", pa.string()), ("docs", pa.int64()),
                     ("size", pa.int64()), ("columns", pa.list_(pa.binary())), ("facts", pa.binary())]))

            for batch in batches:
                for piece in hashing.slices(batch, len(kept), BATCH_BYTES):
                    (third,), firsts = grams(piece.column(len(kept)).to_pylist(), 1)
                    plain, third = self.words.find(third, 1, places=True)
                    third = third.astype(np.uint32)
                    second = np.roll(third, 1)
                    second[firsts[:-1]] = begin
                    first = np.roll(second, 1)
                    first[firsts[:-1]] = begin
                    held.append([first, second, third])
                    if scored:
                        out = piece.column(kept.index("held_out")).to_numpy(zero_copy_only=False)
                        number = np.arange(docs, docs + len(out)) * 2 + out.astype(bool)
                        held[-1].append(np.repeat(number, np.diff(firsts)).astype(np.uint32))
                        total = lambda x: pa.array(np.add.reduceat(x, firsts[:-1]))
                        facts.append(pa.RecordBatch.from_arrays(
                            [*piece.columns[:-1], pa.array(np.diff(firsts)), total((plain > 0).astype(np.int64)),
                             total(np.log10((plain + 1) / (tokens + known + 1)))],
                            names=[*kept, "n_tokens", "n_known", "base_score"]))
                    docs += piece.num_rows
                    size += 16 * len(third)
                    if size >= HELD_BYTES:
                        yield flush()
                        held, facts, docs, size = [], [], 0, 0
            if size:
                yield flush()

        return texts.mapInArrow(spread, "part int, chunk string, docs long, size long, "
                                        "columns array<binary>, facts binary").groupBy("part")


@dataclass(frozen=True)
class Shorter:
    """What scoring needs to know of the whole corpus beside the trigrams of a part."""

    blocks: dict[int, str]             # arrays: how many words precede each word
    unigrams: tuple[float, ...]        # how many words have 1, 2, 3 and 4 before them,
    entries: float                     # how many have any,
    total: float                       # and their sum
    pairs: tuple[float, ...]           # the same for pairs
    trigrams: tuple[float, ...]        # how many trigrams occur 1, 2, 3 and 4 times
    frequent: dict[int, list[str]]     # arrays of the pairs that begin with a frequent word

    def chances(self, words: np.ndarray, known: float) -> np.ndarray:
        """Probability of each word without context."""
        if not self.total:
            return np.full(len(words), 1 / (known + 1))
        before = np.zeros(len(words))
        block = words // WORD_BLOCK
        for k in np.unique(block).tolist():
            if k in self.blocks:
                before[block == k] = array(self.blocks[k])[words[block == k] % WORD_BLOCK]
        off = discounts(self.unigrams)
        n1, n2 = self.unigrams[:2]
        left = off[1] * n1 + off[2] * n2 + off[3] * (self.entries - n1 - n2)
        return (taken_off(before, off) + left / (known + 1)) / self.total


def shorter_counts(texts: DataFrame, trigrams: Trigrams) -> Shorter:
    """Counts of distinct neighbours over the texts to learn from."""
    spark = texts.sparkSession
    folder = new_folder(spark, "preceding")
    often = trigrams.slices()[0].astype(np.int64)

    def count(part: pa.Table) -> pa.Table:
        pieces = part.to_pylist()
        first, second, third = (np.concatenate([expanded(p["columns"][k], p["size"]) for p in pieces])
                                for k in range(3))
        order, pair, starts = grouped(joined(second, third))
        second, third = second[order[starts]], third[order[starts]]
        keys = np.sort(joined(pair, first[order]))
        new = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        times = np.diff(new, append=len(keys))
        preceding = np.bincount((keys[new] >> np.uint64(32)).astype(np.int64))
        rows = [{"trigrams": seen_times(times), "pairs": seen_times(preceding)}]
        for word in np.intersect1d(second, often).tolist():
            a, b = np.searchsorted(second, [word, word + 1])
            path = f"{folder}/{uuid.uuid4().hex}.npy"
            save(path, np.stack([third[a:b], preceding[a:b]]).astype(np.int64))
            rows.append({"word": word, "path": path})
        words, times = np.unique(third, return_counts=True)
        cuts = np.flatnonzero(np.diff(words // WORD_BLOCK, prepend=-1, append=-1))
        rows += [{"block": int(words[a] // WORD_BLOCK), "size": int(b - a),
                  "columns": [squeezed(words[a:b] % WORD_BLOCK), squeezed(times[a:b])]}
                 for a, b in zip(cuts[:-1], cuts[1:])]
        return pa.Table.from_pylist(rows, schema=pa.schema(
            [("trigrams", pa.list_(pa.float64())), ("pairs", pa.list_(pa.float64())), ("word", pa.int64()),
             ("path", pa.string()), ("block", pa.int64()), ("size", pa.int64()),
             ("columns", pa.list_(pa.binary()))]))

    def add_up(block: pa.Table) -> pa.Table:
        before = np.zeros(WORD_BLOCK, np.int64)
        for p in block.to_pylist():
            before[expanded(p["columns"][0], p["size"])] += expanded(p["columns"][1], p["size"])
        path = f"{folder}/{uuid.uuid4().hex}.npy"
        save(path, smallest(before))
        return pa.table({"block": block.column("block")[:1], "path": [path], "seen": [seen_times(before)],
                         "entries": [float((before > 0).sum())], "total": [float(before.sum())]})

    counts = written(trigrams.deal(texts, False).applyInArrow(
        count, "trigrams array<double>, pairs array<double>, word long, path string, block long, "
               "size long, columns array<binary>"), "neighbours")
    blocks = written(counts.where("block is not null").select("block", "size", "columns").groupBy("block").applyInArrow(
        add_up, "block long, path string, seen array<double>, entries double, total double"), "preceding-words").collect()
    parts = counts.where("trigrams is not null").select("trigrams", "pairs").collect()  # one small row a part
    frequent = {}
    for r in counts.where("word is not null").select("word", "path").collect():
        frequent.setdefault(r.word, []).append(r.path)
    summed = lambda rows: tuple(sum(r[k] for r in rows) for k in range(4))
    return Shorter({r.block: r.path for r in blocks}, summed([r.seen for r in blocks]),
                   sum(r.entries for r in blocks), sum(r.total for r in blocks),
                   summed([r.pairs for r in parts]), summed([r.trigrams for r in parts]), frequent)


def with_context(counts, off, total, left, chance) -> np.ndarray:
    """Probability after a context with these sums, from that after a shorter one.

    The weight of the shorter one has 32 bits, as in stored tables, so that both
    ways to score a text agree.
    """
    known = np.maximum(total, 1)
    weight = (left / known).astype(np.float32)
    return np.where(total > 0, taken_off(counts, off) / known + weight * chance, chance)


def trigram_scores(first, second, third, learned, shorter: Shorter, known: float) -> tuple[np.ndarray, np.ndarray]:
    """An order of the given trigrams, and in it the log10 probability of each one's last word.

    They must hold every trigram with the same first two words, and, unless their
    middle word is frequent, every one with the same middle word.
    """
    order, pair, starts = grouped(joined(second, third))
    ends = order[starts]
    again, gram, starts = grouped(joined(pair, first[order]))
    pair, order = pair[again][starts], order[again]
    times = np.bincount(gram, weights=learned[order])

    middle, last = second[ends], third[ends]
    preceding = np.bincount(pair, weights=times > 0)
    off = discounts(shorter.pairs)
    cuts = np.flatnonzero(np.diff(middle.astype(np.int64), prepend=-1))
    word = np.repeat(np.arange(len(cuts)), np.diff(cuts, append=len(middle)))
    total, left = np.bincount(word, weights=preceding), np.bincount(word, weights=spared(preceding, off))
    for k, (a, b) in enumerate(zip(cuts, [*cuts[1:], len(middle)])):
        if int(middle[a]) in shorter.frequent:
            words, counts = np.concatenate([array(p) for p in shorter.frequent[int(middle[a])]], axis=1)
            by_word = np.argsort(words)
            at = by_word[np.minimum(np.searchsorted(words, last[a:b], sorter=by_word), len(words) - 1)]
            preceding[a:b] = np.where(words[at] == last[a:b], counts[at], 0)
            total[k], left[k] = counts.sum(), spared(counts, off).sum()
    chance = shorter.chances(last, known)
    chance = with_context(preceding, off, total[word], left[word], chance)[pair]

    off = discounts(shorter.trigrams)
    at = order[starts]
    by_context, context, _ = grouped(joined(first[at], second[at]))
    place = np.empty_like(context)
    place[by_context] = context
    total, left = np.bincount(place, weights=times)[place], np.bincount(place, weights=spared(times, off))[place]
    chance = with_context(times, off, total, left, chance)
    return order, np.log10(chance)[gram]


def score_corpus(texts: DataFrame) -> DataFrame:
    """Scores all rows of (..., held_out, text) by a trigram model of those not held out.

    The scores replace the text, as in ``score_texts``.  Trigrams meet their counts
    in one shuffle by middle word, so no worker needs a table of all n-grams.
    """
    learned = texts.where(~F.col("held_out"))
    words = counted(learned.select("text"), range_count(learned), 1)
    trigrams = Trigrams(words, range_count(texts))
    shorter = shorter_counts(learned, trigrams)

    def score(part: pa.Table) -> pa.Table:
        pieces = part.to_pylist()
        starts = np.cumsum([0, *(p["docs"] for p in pieces)])
        first, second, third, doc = (np.concatenate([expanded(p["columns"][k], p["size"]) for p in pieces])
                                     for k in range(4))
        learned = doc % 2 == 0
        doc = doc // 2 + np.repeat(starts[:-1], [p["size"] for p in pieces])
        order, scores = trigram_scores(first, second, third, learned, shorter, words.entries)
        sums = np.bincount(doc[order], weights=scores, minlength=starts[-1])
        rows = []
        for p, a, b in zip(pieces, starts, starts[1:]):
            found = np.flatnonzero(sums[a:b])
            rows.append({"chunk": p["chunk"], "size": len(found), "docs": squeezed(found),
                         "sums": sums[a:b][found].tobytes(), "facts": p["facts"]})
        return pa.Table.from_pylist(rows, schema=pa.schema(
            [("chunk", pa.string()), ("size", pa.int64()), ("docs", pa.binary()), ("sums", pa.binary()),
             ("facts", pa.binary())]))

    def finish(chunk: pa.Table) -> pa.Table:
        pieces = chunk.to_pylist()
        facts = pa.ipc.open_stream(next(p["facts"] for p in pieces if p["facts"])).read_all()
        total = np.zeros(facts.num_rows)
        for p in pieces:
            total[expanded(p["docs"], p["size"])] += np.frombuffer(p["sums"])
        return facts.append_column("score", pa.array(total))

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in texts.schema if f.name != "text"]
    scored = trigrams.deal(texts, True).applyInArrow(
        score, "chunk string, size long, docs binary, sums binary, facts binary").groupBy("chunk").applyInArrow(
        finish, ", ".join([*fields, "n_tokens long", "n_known long", "base_score double", "score double"]))
    return scored.withColumn("train_tokens", F.lit(int(words.total)))


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Scores every document with a model of those that are not held out (six in seven)."""
    fold = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 7
    documents = table(spark, root, "documents").select("doc_id", (fold == 2).alias("held_out"),
                                                       "text")
    return score_corpus(documents).select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens",
                                          "base_score", "score")
