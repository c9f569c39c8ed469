"""Which language a text is in, from all that is known about it.

Three kinds of evidence are multiplied: how likely each language makes the
text's letter trigrams, how often texts that declare a given language are in
each language, and how often texts of the same host are.  Host frequencies are
smoothed towards those of the address suffix (``.fr``), and these towards the
whole corpus, so a host with few texts follows its suffix.  All frequencies are
grouped sums over the corpus; a text's own share is taken out before it is
judged by them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.llm import hashing
from roadwatch.llm.tables import table, written

UNKNOWN = "und"
CELLS = 1 << 16            # hashed trigrams
FIT_TEXTS = 400            # labelled texts per language that the trigram model learns from
TEXT_WEIGHT = 60           # a text counts as so many independent trigrams at most
SMOOTHING = 20.0           # texts' worth of the wider group's frequencies
WORDLESS = 100.0           # evidence for ``und`` when a text has no letters at all
MIN_PROBABILITY = 0.5
BATCH_BYTES = 1 << 20


def trigrams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed byte trigrams of letters (at most one space), each one's text, and
    the number of letter bytes in each text."""
    data, starts = hashing.join_texts([t.lower() if t else t for t in texts])
    letter = hashing.ALPHANUMERIC & ~np.isin(np.arange(256), np.arange(48, 58))
    solid = letter[data]
    kept = np.flatnonzero(solid | np.concatenate([[False], solid[:-1]]))  # one space after a word
    codes = np.where(solid, data, 32)[kept].astype(np.uint32)
    owner = np.searchsorted(starts, kept, side="right") - 1
    mixed = ((codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:]) * np.uint32(2654435761)) >> 16
    whole = owner[:-2] == owner[2:]
    return mixed[whole], owner[:-2][whole], np.bincount(owner, solid[kept], len(texts))


def fit(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages, and the log-likelihood of each trigram under each of them.

    Learns from up to FIT_TEXTS texts a label, chosen by hash.  The last
    language, ``und``, makes all trigrams equally likely: it wins for texts that
    resemble none of the others.
    """
    rows = labelled.where("label is not null and label <> ''")
    sizes = rows.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    sample = (rows.join(F.broadcast(sizes), "label")
              .where(F.pmod(F.xxhash64("id", "text"), F.lit(1 << 20)) < FIT_TEXTS / F.col("n") * (1 << 20))
              .select("label", "text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Trigrams per label; a text counts as a whole, however long it is."""
        for batch in batches:
            for part in hashing.slices(batch, 1, BATCH_BYTES):
                cells, owner, _ = trigrams(part.column(1).to_pylist())
                kinds = part.column(0).dictionary_encode()
                label = kinds.indices.to_numpy()[owner]
                counts = [np.bincount(cells[label == k], minlength=CELLS) for k in range(len(kinds.dictionary))]
                yield pa.RecordBatch.from_arrays(
                    [kinds.dictionary, pa.array([c.astype("<i8").tobytes() for c in counts], pa.binary())],
                    names=["label", "counts"])

    def learn(texts: pa.Table) -> pa.Table:
        counts = np.full(CELLS, 0.02)
        for part in texts.column("counts"):
            counts += np.frombuffer(part.as_py(), dtype="<i8")
        likely = np.log(counts / counts.sum()).astype(np.float32)
        return pa.table({"label": [texts.column("label")[0].as_py()], "likely": [likely.tobytes()]})

    # One row a language.
    learned = sorted(sample.mapInArrow(count, "label string, counts binary").groupBy("label")
                     .applyInArrow(learn, "label string, likely binary").collect())
    likelihood = [np.frombuffer(r.likely, dtype=np.float32) for r in learned]
    likelihood.append(np.full(CELLS, -np.log(CELLS)))
    return [*(r.label for r in learned), UNKNOWN], np.array(likelihood, dtype=np.float32)


def text_evidence(texts: DataFrame, likelihood: np.ndarray) -> DataFrame:
    """Replaces column ``text`` by ``likely``, its log-likelihood per language, and
    ``share``, the probabilities that follow from the text alone."""
    shared = texts.sparkSession.sparkContext.broadcast(likelihood)
    kept = [c for c in texts.columns if c != "text"]
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in texts.schema
                       if f.name != "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for part in hashing.slices(batch, len(kept), BATCH_BYTES):
                cells, owner, letters = trigrams(part.column(len(kept)).to_pylist())
                sums = np.array([np.bincount(owner, row[cells], minlength=part.num_rows)
                                 for row in model]).T
                n = np.bincount(owner, minlength=part.num_rows)[:, None]
                sums = sums * np.minimum(n, TEXT_WEIGHT) / np.maximum(n, 1)
                sums[letters == 0, -1] = WORDLESS
                ends = np.arange(part.num_rows + 1, dtype=np.int32) * len(model)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], *(pa.ListArray.from_arrays(ends, pa.array(x.ravel()))
                                           for x in (sums, normal(sums)))],
                    names=[*kept, "likely", "share"])

    return texts.select(*kept, "text").mapInArrow(
        run, f"{fields}, likely array<double>, share array<double>")


def normal(logs: np.ndarray) -> np.ndarray:
    """Probabilities from log-probabilities, row by row."""
    chances = np.exp(logs - logs.max(axis=1, keepdims=True))
    return chances / chances.sum(axis=1, keepdims=True)


def smoothed(sums: np.ndarray, wider: np.ndarray) -> np.ndarray:
    """Frequencies in a group, leaning on those of the wider group."""
    sums = np.maximum(sums, 0.0)
    return (sums + SMOOTHING * wider) / (sums.sum(axis=1, keepdims=True) + SMOOTHING)


def fuse(languages: list[str], corpus: np.ndarray, kept: list[str]):
    """Task that turns text evidence and group sums into language and probability."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            text, of_host, of_suffix, of_label = (
                batch.column(len(kept) + k).flatten().to_numpy().reshape(batch.num_rows, -1)
                for k in range(4))
            own = normal(text)
            by_host = smoothed(of_host - own, smoothed(of_suffix - own, corpus))
            by_label = smoothed(of_label - own, corpus)
            chances = normal(text + np.log(by_host) + np.log(by_label / corpus))
            best = chances.argmax(axis=1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:len(kept)], pa.array(np.array(languages, dtype=object)[best]),
                 pa.array(chances.max(axis=1))],
                names=[*kept, "language", "probability"])

    return run


def identify(texts: DataFrame, languages: list[str], likelihood: np.ndarray) -> DataFrame:
    """Adds ``language`` and ``probability`` to rows with text, declared, host and suffix.

    The columns text, declared, host and suffix are replaced.  Null or empty
    evidence counts as a group of its own.  A text without letters is
    ``und``; a text too short for trigrams is judged by its surroundings.
    """
    named = texts.withColumns({c: F.lower(F.coalesce(c, F.lit("")))
                               for c in ("declared", "host", "suffix")})
    seen = written(text_evidence(named, likelihood), "language-evidence")
    kept = [c for c in seen.columns if c not in ("declared", "host", "suffix", "likely", "share")]

    def sums(name: str, *keys: str) -> DataFrame:
        total = F.array(*[F.sum(F.col("share")[k]) for k in range(len(languages))])
        return seen.groupBy(*keys).agg(total.alias(name))

    corpus = np.array([x or 0.0 for x in sums("total").first()[0]]) + 1 / len(languages)
    joined = (seen.join(sums("of_host", "host", "suffix"), ["host", "suffix"])
              .join(sums("of_suffix", "suffix"), "suffix")
              .join(sums("of_label", "declared"), "declared"))
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in seen.schema if f.name in kept]
    return (joined.select(*kept, "likely", "of_host", "of_suffix", "of_label")
            .mapInArrow(fuse(languages, corpus / corpus.sum(), kept),
                        ", ".join([*fields, "language string", "probability double"])))


def accepted() -> Column:
    """A text is kept when one known language is more likely than all others together."""
    return (F.col("language") != UNKNOWN) & (F.col("probability") >= MIN_PROBABILITY)


def document_evidence(documents: DataFrame) -> DataFrame:
    """Documents declare a language; their source stands for the host."""
    return documents.select(F.col("doc_id").alias("id"), "text", F.col("lang").alias("declared"),
                            F.col("source").alias("host"), F.lit("").alias("suffix"))


def page_evidence(pages: DataFrame) -> DataFrame:
    """Visible text, the markup's ``lang`` attribute, and the address of web pages."""
    host = F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return pages.select(
        F.col("page_id").alias("id"),
        F.regexp_replace("html", r"(?is)<script.*?</script>|<style.*?</style>|<[^>]*>|&[a-z0-9#]+;",
                         " ").alias("text"),
        F.regexp_extract("html", r"(?is)<html[^>]*?\slang\s*=\s*[\"']?([a-z]+)", 1).alias("declared"),
        host.alias("host"), F.regexp_extract(host, r"\.([^.]+)$", 1).alias("suffix"))


def identify_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document (doc_id) and web page (page_id), fused with
    what markup, address and host say; the trigram model learns from documents."""
    documents = document_evidence(table(spark, root, "documents"))
    pages = page_evidence(table(spark, root, "pages"))
    languages, likelihood = fit(documents.select("id", "text", F.col("declared").alias("label")))
    rows = (documents.withColumn("page", F.lit(False))
            .unionByName(pages.withColumn("page", F.lit(True))))
    return identify(rows, languages, likelihood).select(
        F.when(~F.col("page"), F.col("id")).alias("doc_id"),
        F.when(F.col("page"), F.col("id")).alias("page_id"),
        "language", "probability", accepted().alias("accepted"))


def keep_identified(documents: DataFrame) -> DataFrame:
    """The documents in a known language, with their own columns.

    Decided per distinct (doc_id, text); equal rows are kept or dropped together.
    """
    evidence = document_evidence(documents).withColumn("key", F.xxhash64("id", "text"))
    languages, likelihood = fit(evidence.select("id", "text", F.col("declared").alias("label")))
    rejected = (identify(evidence, languages, likelihood).where(~accepted())
                .select("key").distinct())
    return (documents.withColumn("_key", F.xxhash64("doc_id", "text"))
            .join(rejected, F.col("_key") == rejected["key"], "left_anti").drop("_key"))
