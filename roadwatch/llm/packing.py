"""Training sequences of fixed length: concatenate all documents and cut.

The first pass turns texts into token ids and stores them, each with its
position among the tokens of its task.  Running sums over the totals of the
tasks, one small row each, then give every document its place in one sequence
of all tokens.  The second pass cuts that sequence into windows of equal
length and writes a boundary record for every piece of a document: where it
starts in its document and where it lies in its window.  So only the last
window can be short, and a document of any length needs no special care.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadwatch.llm import bpe, hashing
from roadwatch.llm.tables import table, written

RANK_FILE = "byte_bpe_50k.tiktoken"
LENGTH = 2048
END = 1                       # id that follows each document
BATCH_BYTES = 4 << 20
PART_CHARS = 1 << 20          # a longer text is encoded in parts

# No token reaches across this point: a single space belongs to the word after it.
WORD_START = re.compile(r"(?= \S)")


@lru_cache(maxsize=2)
def encoding(rank_file: bytes) -> tiktoken.Encoding:
    lines = (line.split() for line in rank_file.splitlines() if line)
    return tiktoken.Encoding("documents", pat_str=bpe.PATTERN, special_tokens={},
                             mergeable_ranks={base64.b64decode(t): int(rank) for t, rank in lines})


def encode(text: str, tokenizer: tiktoken.Encoding) -> bytes:
    """Token ids as little-endian 32-bit integers; names of special tokens are plain text."""
    ids, at = [], 0
    while at < len(text):
        cut = WORD_START.search(text, at + PART_CHARS)
        end = cut.start() if cut else len(text)
        ids.append(tokenizer.encode_to_numpy(text[at:end]).astype("<u4").tobytes())
        at = end
    return b"".join(ids)


def tokenize(texts: DataFrame, id_column: str, text_column: str, rank_file: str,
             end: int = END) -> DataFrame:
    """Stored table of token ids, each text followed by ``end``.

    ``task`` and ``before`` (tokens of the task's earlier texts) place the
    text.  A null text counts as empty: its only token is ``end``.
    The rank file (under 1 MB) is read once and sent to the workers.
    """
    with open(rank_file, "rb") as f:
        ranks = texts.sparkSession.sparkContext.broadcast(f.read())
    last = np.array([end], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = encoding(ranks.value)
        task, done = TaskContext.get().partitionId(), 0
        for batch in batches:
            for part in hashing.slices(batch, 1, BATCH_BYTES):
                ids = [encode(t or "", tokenizer) + last for t in part.column(1).to_pylist()]
                ends = np.cumsum([0] + [len(i) // 4 for i in ids])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(np.full(len(ids), task, dtype=np.int32)),
                     pa.array(done + ends[:-1]), pa.array(np.diff(ends)), pa.array(ids, pa.binary())],
                    names=["id", "task", "before", "tokens", "ids"])
                done += int(ends[-1])

    rows = texts.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return written(rows.mapInArrow(run, f"id {kind}, task int, before long, tokens long, ids binary"),
                   "token-ids")


def pack(tokens: DataFrame, length: int = LENGTH, with_ids: bool = True) -> DataFrame:
    """Pieces of the texts from ``tokenize``, each inside one sequence.

    ``start`` is the number of the text's ids before the piece, ``length`` its
    own, ``sequence_id`` and ``offset`` its place, ``doc_tokens`` the size of
    the text, ``ids_crc32`` a checksum and ``token_ids`` the ids themselves
    (left out if not wanted).  Sequences are numbered from 0 without gaps; all
    but the last are full.  Repeated rows are packed one by one.
    """
    totals = tokens.groupBy("task").agg(F.sum("tokens").alias("total"))
    # One row a task; written, so that Spark knows the size before it broadcasts them.
    earlier = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    bases = written(totals.select("task", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base")),
                    "token-offsets")
    placed = tokens.join(bases, "task").select(
        "id", (F.col("base") + F.col("before")).alias("at"), "tokens", "ids")
    kind = tokens.schema["id"].dataType.simpleString()
    fields = (f"id {kind}, start long, length long, ids_crc32 long, doc_tokens long, "
              "sequence_id long, offset long" + (", token_ids array<int>" if with_ids else ""))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in hashing.slices(batch, 3, BATCH_BYTES):
                yield _pieces(part, length, with_ids)

    return placed.mapInArrow(cut, fields)


def _pieces(texts: pa.RecordBatch, length: int, with_ids: bool) -> pa.RecordBatch:
    at, size = (texts.column(k).to_numpy() for k in (1, 2))
    first, last = at // length, (at + size - 1) // length
    pieces = last - first + 1
    row = np.repeat(np.arange(len(at)), pieces)
    sequence = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces) + first[row]
    begin = np.maximum(sequence * length, at[row])
    end = np.minimum((sequence + 1) * length, (at + size)[row])
    start = begin - at[row]
    ids = [memoryview(i) for i in texts.column(3).to_pylist()]
    parts = [ids[r][4 * a:4 * b] for r, a, b in zip(row.tolist(), start.tolist(), (end - at[row]).tolist())]
    columns = [texts.column(0).take(pa.array(row)), pa.array(start), pa.array(end - begin),
               pa.array(map(zlib.crc32, parts), pa.int64()), pa.array(size[row]),
               pa.array(sequence), pa.array(begin - sequence * length)]
    names = ["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    if with_ids:
        ends = np.concatenate([[0], np.cumsum(end - begin)]).astype(np.int32)
        flat = pa.array(np.frombuffer(b"".join(parts), dtype="<i4"))
        columns, names = [*columns, pa.ListArray.from_arrays(ends, flat)], [*names, "token_ids"]
    return pa.RecordBatch.from_arrays(columns, names=names)


def sequences(pieces: DataFrame) -> DataFrame:
    """One row a sequence: its ``token_ids`` and ``boundaries``, where its pieces begin."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "token_ids")))  # one sequence's pieces
    return pieces.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.flatten("parts.token_ids").alias("token_ids"),
        F.col("parts.offset").alias("boundaries"))


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in sequences of 2,048 tokens; one row per piece of a document."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    tokens = tokenize(table(spark, root, "documents"), "doc_id", "text", path)
    return pack(tokens, with_ids=False).withColumnRenamed("id", "doc_id")
