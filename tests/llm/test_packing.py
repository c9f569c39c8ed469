"""Packed sequences hold every token of every text once, and ids are those of the tokenizer."""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from roadwatch.llm import packing
from tests.llm.conftest import words


@pytest.fixture(scope="module")
def tokenizer():
    found = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found.encode_special_tokens = True
    return lambda text: found.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], packing.RANK_FILE)


def test_ids_equal_the_tokenizer(tokenizer, rank_file, monkeypatch):
    monkeypatch.setattr(packing, "PART_CHARS", 7)
    with open(rank_file, "rb") as f:
        ranks = packing.encoding(f.read())
    for text in ("", " ", "  a   b \n c\t d ", "it's <|endoftext|> 12 345", "é́ \x1c \x85 　ß 😀\r\n  x",
                 "ab" * 3000, words(8, 500)):
        assert np.frombuffer(packing.encode(text, ranks), "<u4").tolist() == tokenizer(text)


@pytest.mark.parametrize("length", [1, 64, 100_000])
def test_pieces_cover_every_text(documents, rows, tokenizer, rank_file, length):
    tokens = packing.tokenize(documents, "doc_id", "text", rank_file)
    pieces = packing.pack(tokens, length).collect()
    places, texts = defaultdict(list), defaultdict(list)
    for p in pieces:
        ids = np.array(p.token_ids, dtype="<u4")
        assert p.length == len(ids) > 0 and p.ids_crc32 == zlib.crc32(ids.tobytes())
        places[p.sequence_id].append((p.offset, p.length))
        texts[p.sequence_id * length + p.offset - p.start].append((p.start, p.id, p.doc_tokens, p.token_ids))
    whole = []
    for parts in texts.values():
        ids = [i for part in sorted(parts) for i in part[3]]
        assert len(ids) == parts[0][2]
        whole.append((parts[0][1], tuple(ids)))
    assert Counter(whole) == Counter((i, (*tokenizer(t), packing.END)) for i, t in rows)
    assert sorted(places) == list(range(len(places)))
    for sequence, parts in places.items():
        at = 0
        for offset, size in sorted(parts):
            assert offset == at
            at += size
        assert at == length or sequence == len(places) - 1


def test_sequences_hold_their_pieces(documents, rank_file, empty):
    tokens = packing.tokenize(documents, "doc_id", "text", rank_file)
    pieces = packing.pack(tokens, 64)
    total = tokens.agg({"tokens": "sum"}).first()[0]
    sequences = packing.sequences(pieces).collect()
    assert sorted(len(s.token_ids) for s in sequences)[1:] == [64] * (total // 64)
    assert sum(len(s.boundaries) for s in sequences) == pieces.count()
    assert all(s.token_ids[b - 1] == packing.END for s in sequences for b in s.boundaries if b)
    assert packing.pack(packing.tokenize(empty, "doc_id", "text", rank_file)).count() == 0
