"""Byte-level BPE: exact encoding in linear time, and decoding.

A sequence of tokens is the BPE encoding of its bytes exactly when each pair
of neighbours is the encoding of its own bytes.  So a piece of text is encoded
from left to right with the longest token that starts there and suits the
token before it; where none does, the last token is taken back and the next
shorter one tried.  Bytes are mapped to the characters of Latin-1, because
the automaton that finds the longest tokens works on text.
"""

from __future__ import annotations

import base64
import hashlib
import os
import struct
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from roadwatch.llm.tables import table

PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
           r"|\s+(?!\S)|\s+")
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# Encodings of recent short pieces and checked pairs are kept, up to so many.
MEMO_ENTRIES = 300_000
MEMO_PAIRS = 200_000
MEMO_CHARS = 48


NEVER = 1 << 40


def merge(piece: bytes, ranks: dict[bytes, int]) -> tuple[list[bytes], tuple[bytes, ...]]:
    """BPE by its definition: join the neighbours of lowest rank until none can
    be joined.  Returns the parts and the two that were joined last."""
    parts, joined = [piece[i:i + 1] for i in range(len(piece))], ()
    while len(parts) > 1:
        rank, i = min((ranks.get(parts[i] + parts[i + 1], NEVER), i)
                      for i in range(len(parts) - 1))
        if rank == NEVER:
            break
        joined = (parts[i], parts[i + 1])
        parts[i:i + 2] = [parts[i] + parts[i + 1]]
    return parts, joined


class Pairs(dict):
    """Whether BPE leaves two tokens as they are when they meet, by (left, right).

    Follows the parts on both sides of the border in merge order: a merge
    across it wins if it ranks before the next merge of either part.  A token
    ranks after its halves, so that rank is also the time of the merge.
    """

    def __init__(self, ranks: dict[bytes, int], halves: dict[bytes, tuple[bytes, ...]]):
        super().__init__()
        self.ranks, self.halves = ranks, halves
        self.edges: tuple[dict, dict] = ({}, {})

    def edge(self, token: bytes, side: int) -> list[tuple[bytes, int]]:
        """The parts that hold the token's first (side 0) or last (side 1) byte
        while it is merged, each with the rank of the merge that ends it."""
        known = self.edges[side].get(token)
        if known is None:
            known = [(token, NEVER)]
            if self.halves[token]:
                inner = self.edge(self.halves[token][side], side)
                known = [*inner[:-1], (inner[-1][0], self.ranks[token]), *known]
            self.edges[side][token] = known
        return known

    def __missing__(self, pair: tuple[bytes, bytes]) -> bool:
        befores, afters = self.edge(pair[0], 1), self.edge(pair[1], 0)
        i = j = 0
        while True:
            before, until = befores[i]
            after, limit = afters[j]
            across = self.ranks.get(before + after, NEVER)
            suits = across == NEVER or across >= until or across > limit
            if not suits or until == limit == NEVER:
                break
            if until <= limit:
                i += 1
            else:
                j += 1
        if len(self) >= MEMO_PAIRS:
            self.clear()
        self[pair] = suits
        return suits


class Encoder(dict):
    """Maps a piece of text to its token ids, as little-endian 32-bit integers."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks
        self.tokens = dict(zip(ranks.values(), ranks))
        self.automaton = ahocorasick.Automaton()
        # A token that merging its own bytes never yields can only stand for a whole piece.
        self.halves = {}
        for token in ranks:
            parts, joined = merge(token, ranks)
            if len(parts) == 1:
                self.halves[token] = joined
        for token in self.halves:
            self.automaton.add_word(token.decode("latin-1"), token)
        self.automaton.make_automaton()
        self.reach = max(map(len, self.halves))
        self.shorter = {token: next((token[:n] for n in range(len(token) - 1, 0, -1)
                                     if token[:n] in self.halves), None) for token in self.halves}
        self.pairs = Pairs(ranks, self.halves)

    def __missing__(self, piece: str) -> bytes:
        raw = piece.encode("utf-8", "replace")
        whole = self.ranks.get(raw)
        ids = ([whole] if whole is not None
               else [self.ranks[token] for token in self.backtrack(raw)])
        ids = struct.pack(f"<{len(ids)}I", *ids)
        if len(piece) <= MEMO_CHARS:
            if len(self) >= MEMO_ENTRIES:
                self.clear()
            self[piece] = ids
        return ids

    def backtrack(self, raw: bytes) -> list[bytes]:
        text, size, reach = raw.decode("latin-1"), len(raw), self.reach
        longest, shorter, pairs = self.automaton.iter_long, self.shorter, self.pairs
        dead = bytearray(size + 1)  # positions from which no encoding reaches the end
        found: list[bytes] = []
        at, last = 0, None
        token = next(longest(text[:reach]))[1]
        while True:
            while token is not None:
                end = at + len(token)
                if not dead[end] and (last is None or pairs[last, token]):
                    break
                token = shorter[token]
            if token is None:
                dead[at] = 1
                token = found.pop()
                at -= len(token)
                last = found[-1] if found else None
                continue
            found.append(token)
            if end == size:
                return found
            at, last = end, token
            token = next(longest(text[at:at + reach]))[1]

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, _pattern().findall(text)))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


@lru_cache(maxsize=1)
def _pattern() -> regex.Pattern:
    return regex.compile(PATTERN)


@lru_cache(maxsize=2)
def encoder(rank_file: bytes) -> Encoder:
    """Encoder for the content of a rank file, built once per worker process."""
    lines = (line.split() for line in rank_file.splitlines() if line)
    return Encoder({base64.b64decode(token): int(rank) for token, rank in lines})


def encode_texts(texts: DataFrame, id_column: str, text_column: str, rank_file: str) -> DataFrame:
    """One row per text: its id, ``token_ids`` and ``decoded``, the bytes the ids stand for.

    A null text counts as empty and has no tokens.  Repeated ids are encoded
    row by row.  The rank file (under 1 MB) is read once and sent to the workers.
    """
    with open(rank_file, "rb") as f:
        ranks = texts.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(ranks.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                ids = [bpe.encode(t or "") for t in part.column(1).to_pylist()]
                flat = np.frombuffer(b"".join(ids), dtype="<i4")
                ends = np.cumsum([0] + [len(i) // 4 for i in ids]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.ListArray.from_arrays(ends, pa.array(flat)),
                     pa.array(map(bpe.decode, ids), pa.binary())],
                    names=["id", "token_ids", "decoded"])

    rows = texts.select(texts[id_column].alias("id"), texts[text_column].alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(run, f"id {kind}, token_ids array<int>, decoded binary")
            .withColumnRenamed("id", id_column))


def token_digests(texts: DataFrame, id_column: str, text_column: str, rank_file: str) -> DataFrame:
    """Number of tokens and digests of the ids and of the decoded bytes, per text.

    Made inside the tasks: token arrays do not travel back to the JVM.
    """
    with open(rank_file, "rb") as f:
        ranks = texts.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(ranks.value)
        for batch in batches:
            counts, ids_digest, text_digest = [], [], []
            for text in batch.column(1):
                ids = bpe.encode(text.as_py() or "")
                counts.append(len(ids) // 4)
                ids_digest.append(hashlib.sha256(ids).hexdigest())
                text_digest.append(hashlib.sha256(bpe.decode(ids)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(ids_digest, pa.string()),
                 pa.array(text_digest, pa.string())],
                names=["id", "n_tokens", "ids_sha256", "decoded_sha256"])

    rows = texts.select(texts[id_column].alias("id"), texts[text_column].alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(
        run, f"id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    ).withColumnRenamed("id", id_column)


def tokenize_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of every document under the multilingual vocabulary."""
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    return token_digests(table(spark, root, "documents"), "doc_id", "text", rank_file)
