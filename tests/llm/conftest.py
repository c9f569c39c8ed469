"""Small made-up documents, with the odd rows that every operator must take."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id long, digest string"


def words(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abdeginorst") for _ in range(rng.randint(2, 7)))
                    for _ in range(n))


@pytest.fixture(scope="session")
def rows() -> list[tuple[int | None, str | None]]:
    """Copies, near copies, shared passages, null, empty, short and long texts, a repeated row."""
    passage, long = words(1, 150), words(2, 6000)
    texts = [words(k, 60 + k) for k in range(10, 20)]
    near = texts[0].split()
    near[30] = "changed"
    return [*enumerate(texts), (20, " ".join(near)), (21, texts[1]), (22, texts[1].upper()),
            (23, words(3, 40) + " " + passage + " " + words(4, 30)), (24, passage + " über ß 😀"),
            (25, None), (26, ""), (27, " \n"), (28, "word"), (29, long), (30, "ab " * 900),
            (31, "same row"), (31, "same row"), (None, words(5, 50)), (None, None)]


@pytest.fixture(scope="session")
def documents(spark, rows):
    """With extra columns whose names operators use themselves."""
    return spark.createDataFrame(
        [(i, t, "en" if i != 3 else None, f"s{(i or 0) % 3}" if i != 4 else None,
          len(t) if t else None, 7, "x") for i, t in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def empty(documents):
    return documents.limit(0)
