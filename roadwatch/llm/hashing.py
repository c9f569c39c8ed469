"""Rolling hashes over whole batches of text, as numpy array operations.

A batch of texts is one byte buffer with a separator between texts.  The
polynomial prefix sums of the buffer give the hash of any byte span in
constant time, so words, shingles and windows are hashed without creating a
Python object for each of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_U = np.uint64
# Multiplier of the polynomial hash and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
SPACES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)

IN_WORD = np.ones(256, dtype=bool)
IN_WORD[list(SPACES)] = False
# Bytes of letters and digits; all bytes of characters beyond ASCII count as letters.
ALPHANUMERIC = np.array([b > 127 or chr(b).isalnum() for b in range(256)])
BYTE_CODES = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x.astype(_U, copy=True)
    x ^= x >> _U(30)
    x *= _U(0xBF58476D1CE4E5B9)
    x ^= x >> _U(27)
    x *= _U(0x94D049BB133111EB)
    x ^= x >> _U(31)
    return x


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept per process and grown by doubling."""
    have = _powers.get(base)
    if have is None:
        have = np.ones(1, dtype=_U)
    while len(have) < n:
        have = np.concatenate([have, have * _U(pow(base, len(have), 1 << 64))])
    _powers[base] = have
    return have[:n]


def prefix_sums(codes: np.ndarray) -> np.ndarray:
    """Sums whose differences identify spans; ``codes`` are 64-bit symbols."""
    sums = np.zeros(len(codes) + 1, dtype=_U)
    np.cumsum(codes * powers(BASE, len(codes)), out=sums[1:])
    return sums


def byte_sums(data: np.ndarray) -> np.ndarray:
    return prefix_sums(BYTE_CODES[data])


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each span [start, end), independent of where it lies."""
    inverse = powers(INVERSE, len(sums))
    return mix((sums[ends] - sums[starts]) * inverse[starts] + ends.astype(_U) - starts.astype(_U))


def words(data: np.ndarray, inside: np.ndarray = IN_WORD) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the maximal runs of word bytes."""
    solid = np.zeros(len(data) + 2, dtype=np.int8)
    solid[1:-1] = inside[data]
    edges = np.diff(solid)
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def join_texts(texts: list[str | None], lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts, each followed by a line break, and the start
    of each text (with one more offset at the end).  Null counts as empty."""
    encoded = [(t or "").encode("utf-8", "replace") for t in texts]
    if lower:
        encoded = [b.lower() for b in encoded]  # bytes.lower changes A-Z only
    starts = np.zeros(len(encoded) + 1, dtype=np.int64)
    np.cumsum([len(b) + 1 for b in encoded], out=starts[1:])
    return np.frombuffer(b"\n".join(encoded) + b"\n" if encoded else b"", dtype=np.uint8), starts


def slices(batch: pa.RecordBatch, column: int, limit: int) -> Iterator[pa.RecordBatch]:
    """Cuts a batch so that each part holds up to ``limit`` bytes of one text
    column; a longer text stands alone."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    total, start = np.cumsum(sizes, dtype=np.int64), 0
    while start < len(sizes):
        done = int(total[start - 1]) if start else 0
        end = max(start + 1, int(np.searchsorted(total, done + limit, side="right")))
        yield batch.slice(start, end - start)
        start = end


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values; by sorting, which beats hashing for random numbers."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


def summed(keys: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, ...]:
    """Sorted distinct keys, and the sum of each column per key."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else order
    return keys[first], *(np.add.reduceat(c[order], first) if len(first) else c for c in columns)
