"""Personal data in texts: exact patterns, and a model for what they miss.

Patterns find mail addresses, network addresses, payment cards and phone
numbers.  A semi-Markov conditional random field then reads the words that
carry digits or an ``@``.  It scores whole candidate spans of up to MAX_WORDS
words by features of the span as one piece (digits, check sum, separators, the
word before it) and chooses the best division into spans and their kinds at
once.  Its spans are added where no pattern matched; spans of patterns stay.
"""

from __future__ import annotations

import random
import re
from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.llm.tables import table

PATTERN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*PATTERN_KINDS, "secret")
MAX_WORDS = 6

_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9][0-9.]*")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")  # possessive, so that long runs of digits hold no states
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_MARKED = re.compile(r"[0-9@]")
_WORD = re.compile(r"\S+")
_DIGITS = re.compile(r"[^0-9]+")


def luhn(digits: str) -> bool:
    """The check sum of payment card numbers."""
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _byte(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) <= 3 and int(part or 0) <= 255


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Found from each ``@`` outwards, so a long run of letters is read once."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL_PART:
            start -= 1
        match = _DOMAIN.match(text, at) if start < at else None
        if match:
            done = match.end()
            yield start, done
        at = text.find("@", match.end() if match else at + 1)


def addresses(text: str) -> Iterator[tuple[int, int]]:
    """Four numbers up to 255 joined by dots; a run of more is cut into fours."""
    for run in _DOTTED.finditer(text):
        parts, start, k = run.group().split("."), run.start(), 0
        while k + 4 <= len(parts):
            four = parts[k:k + 4]
            if all(four):
                end = start + sum(map(len, four)) + 3
                if all(map(_byte, four)):
                    yield start, end
                start, k = end + 1, k + 4
            else:
                start, k = start + len(parts[k]) + 1, k + 1


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans (kind, start, end) in code points, by kind and start.  Matches that
    fail their test are dropped without looking for a shorter one."""
    found = [("email", *s) for s in emails(text)]
    found += [("ip", *s) for s in addresses(text)]
    for match in _CARD.finditer(text):
        digits = _DIGITS.sub("", match.group())
        if 13 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *match.span()))
    for match in _PHONE.finditer(text):
        if 9 <= len(_DIGITS.sub("", match.group())) <= 15:
            found.append(("phone", *match.span()))
    return found


# Words that announce a kind of personal data.
CUES = (r"e-?mail|mail|contact", r"ip|host|server|address", r"card|visa|amex|payment",
        r"tel|phone|call|mobile|fax", r"token|key|secret|password|apikey|api_key")
_CUES = [re.compile(rf"(?i)(?:{cue})[\s:=\"']*\Z") for cue in CUES]
_TOKEN = re.compile(r"[A-Za-z0-9_/+=-]{20,}\Z")
_HEX = re.compile(r"(?i)[0-9a-f]{24,}\Z")
_SEPARATED = re.compile(r"\+?[\s().0-9-]+\Z")
_MAIL_LIKE = re.compile(r"[^@\s]+@[^@\s]+\.[^@\s]+\Z")


def cues(before: str) -> tuple[bool, ...]:
    return tuple(bool(cue.search(before)) for cue in _CUES)


def span_features(span: str, announced: tuple[bool, ...], words: int) -> np.ndarray:
    """What a candidate span looks like as a whole; ``announced`` tells the cues before it."""
    digits = _DIGITS.sub("", span)
    n = len(digits)
    quad = span.split(".") if words == 1 else ()
    return np.array([
        1.0, words == 1, words > 2, n == 0, 1 <= n < 9, 9 <= n <= 12, 13 <= n <= 19, n > 19,
        13 <= n <= 19 and luhn(digits), span.startswith("+"), bool(_SEPARATED.match(span)),
        bool(_MAIL_LIKE.match(span)), bool(_HEX.match(span)) and 0 < n < len(span),
        n > 2 and len(span) - n > 8 and bool(_TOKEN.match(span)),
        len(quad) == 4 and all(p.isdecimal() and p.isascii() and _byte(p) for p in quad),
        *announced], dtype=float)


class SpanModel:
    """Semi-Markov CRF.  Kind 0 is "nothing" and always covers a single word."""

    def __init__(self, weights: np.ndarray, moves: np.ndarray):
        self.weights, self.moves = weights, moves

    def scores(self, text: str, words: list[tuple[int, int]]) -> dict[tuple[int, int], tuple]:
        """Features and scores per kind of every candidate segment (first, end) of words."""
        found = {}
        for i in range(len(words)):
            for j in range(i + 1, min(len(words), i + MAX_WORDS) + 1):
                start, end = trimmed(text, words[i][0], words[j - 1][1])
                x = span_features(text[start:end], cues(text[max(0, start - 24):start]), j - i)
                score = self.weights @ x
                if j - i > 1:
                    score[0] = -np.inf
                found[i, j] = x, score
        return found

    def best(self, text: str, words: Iterable[tuple[int, int]]) -> list[tuple[str, int, int]]:
        """The most probable division into spans, without the empty kind.

        Scores are computed as the words arrive.  Only the last MAX_WORDS places
        and the spans on their best paths are held, so a table of numbers of any
        length takes little memory.
        """
        size = len(KINDS) + 1
        score, paths = np.full(size, -np.inf), [None] * size
        score[0] = 0.0
        places: deque = deque(maxlen=MAX_WORDS)
        for first, last in words:
            reach = score[:, None] + self.moves
            places.append((first, reach.max(axis=0), [paths[k] for k in reach.argmax(axis=0)], {}))
            score, paths = np.full(size, -np.inf), [None] * size
            for k, (begin, reached, before, known) in enumerate(places):
                start, end = trimmed(text, begin, last)
                if start not in known:
                    known[start] = cues(text[max(0, start - 24):start])
                n = len(places) - k
                total = reached + self.weights @ span_features(text[start:end], known[start], n)
                if n > 1:
                    total[0] = -np.inf
                for kind in np.flatnonzero(total > score):
                    score[kind] = total[kind]
                    paths[kind] = (before[kind], (KINDS[kind - 1], start, end)) if kind else before[0]
        spans, path = [], paths[int(score.argmax())]
        while path:
            path, span = path
            spans.append(span)
        return spans[::-1]

    def gradient(self, text: str, words: list, gold: dict) -> tuple[np.ndarray, np.ndarray]:
        """Of the log-likelihood of the right segments: {(first, end): kind}."""
        n, segments = len(words), self.scores(text, words)
        ahead = np.full((n + 1, len(KINDS) + 1), -np.inf)
        ahead[0, 0] = 0.0
        after = np.full_like(ahead, -np.inf)
        after[n] = 0.0
        for (i, j), (_, score) in sorted(segments.items(), key=lambda s: s[0][1]):
            ahead[j] = np.logaddexp(ahead[j], np.logaddexp.reduce(
                ahead[i][:, None] + self.moves, axis=0) + score)
        for (i, j), (_, score) in sorted(segments.items(), key=lambda s: -s[0][0]):
            after[i] = np.logaddexp(after[i], np.logaddexp.reduce(
                self.moves + score + after[j], axis=1))
        total = np.logaddexp.reduce(ahead[n])
        weights, moves, previous = np.zeros_like(self.weights), np.zeros_like(self.moves), 0
        for (i, j), (x, score) in segments.items():
            chance = np.exp(ahead[i][:, None] + self.moves + score + after[j] - total)
            weights -= np.outer(chance.sum(axis=0), x)
            moves -= chance
        for (i, j), kind in sorted(gold.items()):
            weights[kind] += segments[i, j][0]
            moves[previous, kind] += 1
            previous = kind
        return weights, moves


def trimmed(text: str, start: int, end: int) -> tuple[int, int]:
    """Without punctuation around it; a leading ``+`` or bracket belongs to a number."""
    while start < end - 1 and not (text[start].isalnum() or text[start] in "+("):
        start += 1
    while end > start + 1 and not text[end - 1].isalnum():
        end -= 1
    return start, end


def made_up_examples(count: int, seed: int = 5) -> Iterator[tuple[str, list, dict]]:
    """Labelled runs of words.  All names and numbers are invented at random."""
    rng = random.Random(seed)
    number = lambda n: "".join(rng.choice("0123456789") for _ in range(n))

    def card() -> str:
        head = number(15)
        digits = next(head + d for d in "0123456789" if luhn(head + d))
        return rng.choice([digits, " ".join(digits[k:k + 4] for k in range(0, 16, 4))])

    def secret() -> str:
        letters = rng.choice(["0123456789abcdef", "0123456789ABCDEF", "0123456789abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ"])
        value = "".join(rng.choice(letters) for _ in range(rng.randint(24, 64)))
        quote = rng.choice(["", '"', "'"])
        return f"{quote}{rng.choice(['', '', 'pk_', 'id-'])}{value}7a{quote}"

    makers = [
        lambda: rng.choice([number(rng.randint(1, 8)), f"{number(2)}.{number(2)}", f"v{number(2)}",
                            f"{number(4)}-{number(2)}-{number(2)}", number(16) + "7",
                            "@" + rng.choice(["home", "noon"]), f"{number(3)}.999.{number(4)}.1",
                            f"{rng.choice(['report', 'Chapter', 'img'])}_{number(rng.randint(1, 4))}",
                            f"www.site{number(1)}.example.com/page/{number(3)}"]),
        lambda: f"{rng.choice(['ann', 'jo.li', 'x'])}{number(2)}@mail{number(1)}.example.com",
        lambda: ".".join(str(rng.randint(0, 255)) for _ in range(4)),
        card,
        lambda: f"+{rng.randint(1, 99)} ({number(3)}) {number(3)}-{number(4)}",
        secret]
    cues = ["", "mail: ", "host ", "card ", "phone ", "token = "]
    for _ in range(count):
        text, words, gold = "", [], {}
        for _ in range(rng.randint(1, 3)):
            kind = rng.randrange(len(makers))
            piece = makers[kind]()
            if kind == 3 and not luhn(_DIGITS.sub("", piece)):
                continue
            # A cue has no digits, so it is context and not a word of the run.
            text += (" " + rng.choice(["", cues[kind]])) if text else rng.choice(["", cues[kind]])
            first, offset = len(words), len(text)
            words += [(offset + m.start(), offset + m.end()) for m in _WORD.finditer(piece)]
            text += piece + rng.choice(["", "", ",", "%%%"])
            words[-1] = words[-1][0], len(text)
            gold[first, len(words)] = kind
        yield text, words, gold


@lru_cache(maxsize=1)
def span_model(examples: int = 150, rounds: int = 8) -> SpanModel:
    """Trained by gradient ascent with steps that shrink per weight."""
    size = len(KINDS) + 1
    model = SpanModel(np.zeros((size, len(span_features("0", cues(""), 1)))), np.zeros((size, size)))
    seen = [np.full_like(model.weights, 1e-2), np.full_like(model.moves, 1e-2)]
    data = list(made_up_examples(examples))
    for _ in range(rounds):
        for example in data:
            for value, step, total in zip((model.weights, model.moves),
                                          model.gradient(*example), seen):
                total += step ** 2
                value += 0.5 * step / np.sqrt(total) - 1e-4 * value
    return model


def all_spans(text: str, model: SpanModel) -> tuple[list, list]:
    """Spans of patterns, and all spans with those the model adds, by kind and start."""
    if not _MARKED.search(text):
        return [], []
    base = pattern_spans(text)
    taken = sorted((start, end) for _, start, end in base)
    added = []
    for marked, run in groupby(free_words(text, taken), key=lambda word: word[0]):
        if marked:
            added += model.best(text, (word[1] for word in run))
    return base, sorted(base + added, key=lambda s: (KINDS.index(s[0]), s[1]))


def free_words(text: str, taken: list[tuple[int, int]]) -> Iterator[tuple[bool, tuple[int, int]]]:
    """All words in order, and whether the model should read them: they have a
    digit or an ``@`` and touch no span in ``taken``."""
    k = 0
    for word in _WORD.finditer(text):
        while k < len(taken) and taken[k][1] <= word.start():
            k += 1
        free = k == len(taken) or taken[k][0] >= word.end()
        yield free and bool(_MARKED.search(word.group())), word.span()


SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
SPANS_COLUMN = "array<struct<kind:string,start:long,end:long>>"


def find_personal_data(texts: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Per row: its id, ``pattern_spans`` and ``spans`` (kind, start, end in code points).

    A null text counts as empty and has no spans.
    """
    model = span_model()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [all_spans(text.as_py() or "", model) for text in batch.column(1)]
            named = [[[dict(zip(("kind", "start", "end"), s)) for s in spans] for spans in side]
                     for side in zip(*found)] or [[], []]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(named[0], SPANS), pa.array(named[1], SPANS)],
                names=["id", "pattern_spans", "spans"])

    rows = texts.select(F.col(f"`{id_column}`").alias("id"),
                        F.col(f"`{text_column}`").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(run, f"id {kind}, pattern_spans {SPANS_COLUMN}, spans {SPANS_COLUMN}")
            .withColumnRenamed("id", id_column))


def redact(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with each span replaced by its kind in brackets; where spans
    overlap, the one that starts first names the whole stretch."""
    out, done = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= done:
            out += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join([*out, text[done:]])


def redact_documents(documents: DataFrame) -> DataFrame:
    """The same rows with personal data in ``text`` blacked out and ``n_chars`` brought up to date.

    Null texts stay null.  Other columns are untouched.
    """
    model = span_model()
    at = documents.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t and redact(t, all_spans(t, model)[1]) for t in batch.column(at).to_pylist()]
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.types[at]))

    clean = documents.mapInArrow(run, documents.schema)
    if "n_chars" not in documents.columns:
        return clean
    return clean.withColumn("n_chars", F.when(
        F.col("n_chars").isNotNull(), F.coalesce(F.length("text"), F.lit(0)))
        .cast(documents.schema["n_chars"].dataType))


def personal_data_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """Counts per kind, a digest of the pattern spans, and all spans of every document."""
    found = find_personal_data(table(spark, root, "documents"), "doc_id", "text")
    listed = lambda c: F.array_join(F.transform(
        c, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("pattern_spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in PATTERN_KINDS],
                        F.sha2(listed("pattern_spans"), 256).alias("base_sha256"),
                        listed("spans").alias("spans"))
