"""Finds training texts that contain items of a benchmark.

The benchmark items are the collection of a BM25 inverted index, and every
passage of every training text is a query to it.  Weights are divided by the
score an item gives itself, so a score is the share of the item that a passage
covers, whatever its length.  Block-max WAND retrieves every item above the
threshold; the word n-grams of its question and answer are then looked up in
the text.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.llm import hashing
from roadwatch.llm.tables import table

K1, B = 1.2, 0.75
BLOCK = 4                  # items under one upper bound
MIN_SCORE = 0.5            # share of an item's own score that makes it a candidate
MIN_OVERLAP = 0.5          # share of its n-grams found in the text that makes it a leak
NGRAM = 5
PASSAGE_WORDS = 128        # at least; always twice the longest item
INDEX_BYTES = 16 << 20     # benchmark text in one index; a larger benchmark takes several
BATCH_BYTES = 1 << 20
BOUND_CELLS = 1 << 22      # bounds (passage by block) computed at once


def word_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and for each text the number of its first word."""
    data, starts = hashing.join_texts(texts, lower=True)
    begin, end = hashing.words(data, hashing.ALPHANUMERIC)
    hashes = hashing.span_hashes(hashing.byte_sums(data), begin, end)
    return hashes, np.searchsorted(begin, starts)


def ngrams(hashes: np.ndarray, n: int = NGRAM) -> np.ndarray:
    """Hashes of the runs of n words; a shorter text is one run."""
    n = min(n, len(hashes))
    if not n:
        return hashes
    first = np.arange(len(hashes) - n + 1)
    return hashing.distinct(hashing.span_hashes(hashing.prefix_sums(hashes), first, first + n))


class ItemIndex:
    """BM25 index over items (id, question, answer)."""

    def __init__(self, items: list[tuple[int, str, str]]):
        self.ids = [i for i, _, _ in items]
        parts, firsts = word_hashes([t for _, q, a in items for t in (q, a)])
        cut = [parts[firsts[k]:firsts[k + 1]] for k in range(2 * len(items))]
        # N-grams of each part, and their length: a shorter part is one run of its own.
        self.questions, self.answers = ([(ngrams(c), min(NGRAM, len(c))) for c in cut[side::2]]
                                        for side in (0, 1))
        words = [np.concatenate(cut[2 * k:2 * k + 2]) for k in range(len(items))]
        lengths = np.array([len(w) for w in words])
        self.passage = max(PASSAGE_WORDS, 2 * int(lengths.max(initial=0)))
        counts = [np.unique(w, return_counts=True) for w in words]
        self.terms, holders = np.unique(np.concatenate(
            [np.empty(0, np.uint64)] + [c[0] for c in counts]), return_counts=True)
        rarity = np.log(1 + (len(items) - holders + 0.5) / (holders + 0.5))
        postings = defaultdict(list)
        for item, (terms, n) in enumerate(counts):
            at = np.searchsorted(self.terms, terms)
            norm = K1 * (1 - B + B * lengths[item] / lengths.mean())
            weight = rarity[at] * n * (K1 + 1) / (n + norm)
            for t, w in zip(at.tolist(), (weight / weight.sum()).tolist()):
                postings[t].append((item, w))
        self.lists, blocks, limits, first = [], [], [], [0]
        for t in range(len(self.terms)):
            owners, weights = map(list, zip(*postings[t]))
            largest: dict[int, float] = {}
            for owner, weight in postings[t]:
                largest[owner // BLOCK] = max(weight, largest.get(owner // BLOCK, 0.0))
            self.lists.append((owners, weights, largest))
            blocks += largest.keys()
            limits += largest.values()
            first.append(len(blocks))
        self.blocks, self.limits, self.first = map(np.array, (blocks, limits, first))

    def candidates(self, passages: np.ndarray, terms: np.ndarray) -> Iterator[tuple[int, int]]:
        """Every passage and block of items whose upper bounds, summed over the
        passage's distinct terms, reach the threshold.  All other blocks are skipped."""
        width = -(-len(self.ids) // BLOCK)
        height = max(1, BOUND_CELLS // width)
        for low in range(0, int(passages[-1]) + 1 if len(passages) else 0, height):
            begin, end = np.searchsorted(passages, [low, low + height])
            start, count = self.first[terms[begin:end]], np.diff(self.first)[terms[begin:end]]
            each = np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())
            cell = np.repeat(passages[begin:end] - low, count) * width + self.blocks[each]
            bounds = np.bincount(cell, self.limits[each])
            for passage, block in zip(*divmod(np.flatnonzero(bounds >= MIN_SCORE), width)):
                yield int(passage) + low, int(block)

    def search(self, terms: list[int], block: int) -> list[tuple[int, float]]:
        """WAND over one block: all its items whose score reaches the threshold.

        Cursors stand on the next item of each term.  The pivot is the first item
        that the limits of the terms up to it could lift over the threshold; only
        pivots are scored, items before them are passed over."""
        found, end = [], (block + 1) * BLOCK
        cursors = []
        for term in terms:
            owners, weights, largest = self.lists[term]
            if block in largest:
                at = bisect_left(owners, block * BLOCK)
                cursors.append([owners[at], at, owners, weights, largest[block]])
        while cursors:
            cursors.sort(key=itemgetter(0))
            bound = 0.0
            for item, *_, limit in cursors:
                bound += limit
                if bound >= MIN_SCORE:
                    break
            else:
                break
            if cursors[0][0] == item:
                score = sum(c[3][c[1]] for c in cursors if c[0] == item)
                if score >= MIN_SCORE:
                    found.append((item, score))
                item += 1
            for cursor in cursors:
                if cursor[0] < item:
                    cursor[1] = at = bisect_left(cursor[2], item, cursor[1])
                    cursor[0] = cursor[2][at] if at < len(cursor[2]) else end
            cursors = [c for c in cursors if c[0] < end]
        return found

    def leaks(self, texts: list[str | None]) -> list[tuple[int, int, float, float, float]]:
        """(text number, item number, score, question and answer overlap) of each leak."""
        hashes, firsts = word_hashes(texts)
        at = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        known = np.flatnonzero(self.terms[at] == hashes)
        owner = np.searchsorted(firsts, known, side="right") - 1
        # Passages start every half length, so each word is in two of them.
        half = self.passage // 2
        before = np.concatenate([[0], np.cumsum(np.diff(firsts) // half + 2)])
        second = before[owner] + (known - firsts[owner]) // half + 1
        pairs = hashing.distinct(np.concatenate([second - 1, second]) * len(self.terms)
                          + np.concatenate([at[known]] * 2))
        passages, terms = np.divmod(pairs, len(self.terms))
        best: dict[tuple[int, int], float] = {}
        for passage, block in self.candidates(passages, terms):
            low, high = np.searchsorted(passages, [passage, passage + 1])
            text = int(np.searchsorted(before, passage, side="right")) - 1
            for item, score in self.search(terms[low:high].tolist(), block):
                best[text, item] = max(score, best.get((text, item), 0.0))
        result = []
        for (text, item), score in sorted(best.items()):
            words = hashes[firsts[text]:firsts[text + 1]]
            parts = self.questions[item], self.answers[item]
            shared = [int(np.isin(grams, ngrams(words, n)).sum()) for grams, n in parts]
            sizes = [len(grams) for grams, _ in parts]
            if sum(shared) >= MIN_OVERLAP * sum(sizes):
                result.append((text, item, score, *(
                    n / size if size else None for n, size in zip(shared, sizes))))
        return result


def find_leaks(texts: DataFrame, items: DataFrame) -> DataFrame:
    """Pairs of training text and benchmark item contained in it.

    ``texts`` has doc_id and text, ``items`` has item_id, question and answer.
    Returns doc_id, item_id, score, question_overlap and answer_overlap.  An item
    counts as contained when half of its word n-grams, over question and answer
    together, occur in the text; a part without words has a null overlap.  Null
    texts and items without words match nothing; repeated rows match each.

    Each index holds ``INDEX_BYTES`` of items and is sent to all workers; a
    larger benchmark is taken in as many blocks, one pass over the texts each.
    """
    spark = texts.sparkSession
    kept = items.select("item_id", F.coalesce("question", F.lit("")).alias("question"),
                        F.coalesce("answer", F.lit("")).alias("answer"))
    size = kept.agg(F.sum(F.octet_length("question") + F.octet_length("answer"))).first()[0] or 0
    blocks = size // INDEX_BYTES + 1
    schema = ("doc_id long, item_id long, score double, question_overlap double, "
              "answer_overlap double")
    found = spark.createDataFrame([], schema)
    for block in range(blocks):
        part = kept.where(F.pmod(F.xxhash64("item_id", "question", "answer"), F.lit(blocks))
                          == block).collect()
        part = [tuple(r) for r in part if len(word_hashes([r.question, r.answer])[0])]
        if part:
            shared = spark.sparkContext.broadcast(ItemIndex(sorted(part, key=repr)))
            found = found.union(texts.select(F.col("doc_id").cast("long"), "text")
                                .mapInArrow(_search(shared), schema))
    return found


def _search(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in batches:
            for part in hashing.slices(batch, 1, BATCH_BYTES):
                doc_ids = part.column(0).to_pylist()
                rows = [(doc_ids[t], index.ids[i], *r)
                        for t, i, *r in index.leaks(part.column(1).to_pylist())]
                if rows:
                    kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64()]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                        names=["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])
    return run


def split_items(items: DataFrame) -> DataFrame:
    """Benchmark rows (item_id, text) as question and answer: the last sentence answers."""
    last = F.regexp_extract(F.trim("text"), r"([^.!?\n]*[.!?]*)\z", 1)
    return items.select("item_id", F.trim(last).alias("answer"), F.expr(
        "left(trim(text), length(trim(text)) - length(regexp_extract(trim(text), "
        r"'([^.!?\\n]*[.!?]*)\\z', 1)))").alias("question"))


def leaked_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which documents contain which benchmark items."""
    return find_leaks(table(spark, root, "documents"),
                      split_items(table(spark, root, "benchmark")))
