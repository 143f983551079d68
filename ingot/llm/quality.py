"""Document quality: rule statistics of whole texts, judged by an isolation forest.

Two rules reject a text outright: too few words, or most of its words in
repeated passages.  For the rest, a few ratios of the rule statistics say what
a text looks like (word length, symbols, capitals, repetition, variety), and an
isolation forest scores how unusual that is.  The forest and the score from
which a document is rejected come from a bounded sample of labelled documents;
the statistics and the verdict cover every document.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ingot.llm.isolation_forest import Forest, fit
from ingot.sources.tables import read_table

MIN_WORDS = 50
SYMBOLS = b"#*$%&|<>"
# Labelled documents that fit the forest and set its threshold.
LABELLED_ROWS = 10_000
TREES = 200
# A good document lost counts as much as this many bad ones kept.
GOOD_WEIGHT = 10

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks", "n_distinct")
_CAPITALS, _MARKS = string.ascii_uppercase.encode(), string.punctuation.encode()


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur at least twice."""
    if len(words) < 4:
        return 0
    seen: dict[bytes, int] = {}
    codes = np.fromiter((seen.setdefault(w, len(seen)) for w in words), np.int64, len(words))
    pairs = codes[:-2] * len(seen) + codes[1:-1]
    if len(seen) >= 1 << 21:
        pairs = np.unique(pairs, return_inverse=True)[1]
    _, window, times = np.unique(pairs * len(seen) + codes[2:], return_inverse=True, return_counts=True)
    again = times[window] > 1
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift : shift + len(again)] |= again
    return int(covered.sum())


def text_statistics(text: str) -> tuple[int, ...]:
    """The values named in ``STATISTICS``; words are split at ASCII white space only."""
    raw = text.encode()
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    count = lambda chars: len(raw) - len(raw.translate(None, chars))
    return (
        len(words),
        len(b"".join(words).decode()),
        count(SYMBOLS),
        len(lines) - len(set(lines)),
        repeated_words(words),
        count(_CAPITALS),
        count(_MARKS),
        len(set(words)),
    )


def ratios(statistics: np.ndarray) -> np.ndarray:
    """What the forest sees of each text; square roots keep long tails from ruling the random splits."""
    words, chars, symbols, _, repeats, capitals, marks, distinct = statistics.T.astype(float)
    words, chars = np.maximum(words, 1), np.maximum(chars, 1)
    return np.sqrt(
        np.stack([chars / words, symbols / words, repeats / words, capitals / chars, marks / words, distinct / words], 1)
    )


def failed_rules(statistics: np.ndarray) -> np.ndarray:
    words, repeats = statistics[:, 0], statistics[:, 4]
    return (words < MIN_WORDS) | (100 * repeats > 50 * words)


@dataclass
class QualityModel:
    """The forest, and the score from which a document is rejected; no forest rejects nothing."""

    forest: Forest | None
    threshold: float

    def scores(self, statistics: np.ndarray) -> np.ndarray:
        return self.forest.scores(ratios(statistics)) if self.forest and len(statistics) else np.zeros(len(statistics))


def calibrated(statistics: np.ndarray, good: np.ndarray) -> QualityModel:
    """A model from labelled texts that pass the rules; it needs some of either kind to reject any."""
    passed = ~failed_rules(statistics)
    statistics, good = statistics[passed], good[passed]
    if good.all() or not good.any():
        return QualityModel(None, 2.0)
    model = QualityModel(fit(ratios(statistics), trees=TREES), 2.0)
    scores = model.scores(statistics)
    at = np.unique(scores)
    lost = len(scores[good]) - np.searchsorted(np.sort(scores[good]), at)
    caught = len(scores[~good]) - np.searchsorted(np.sort(scores[~good]), at)
    gain = caught / (~good).sum() - GOOD_WEIGHT * lost / good.sum()
    best = int(gain.argmax())
    if gain[best] <= 0:
        return model
    # Half way to the next lower score leaves room on both sides.
    return QualityModel(model.forest, float((at[best] + at[max(best - 1, 0)]) / 2))


def statistics_of(texts: pa.Array) -> np.ndarray:
    found = [text_statistics(t.as_py() or "") for t in texts]
    return np.array(found, np.int64).reshape(-1, len(STATISTICS))


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS) -> QualityModel:
    """A model from at most ``rows`` labelled documents, chosen by the hash of their id.

    ``labels`` holds doc_id and quality (1 good, 0 bad); rows without a label
    are left out.
    """
    known = labels.select(F.col("doc_id").alias("_id"), F.col("quality").cast("int").alias("_good"))
    known = known.where("_id IS NOT NULL AND _good IS NOT NULL").orderBy(F.xxhash64("_id"), "_id", "_good").limit(rows)

    @F.arrow_udf("array<bigint>")
    def measure(texts: pa.Array) -> pa.Array:
        return pa.array(list(statistics_of(texts)), pa.list_(pa.int64()))

    found = (
        docs.join(F.broadcast(known), docs["doc_id"] == F.col("_id"))
        .select("_id", "_good", measure.asNondeterministic()(F.col("text")).alias("_found"))
        .toPandas()
        .sort_values("_id", kind="stable")
    )
    statistics = np.array(found["_found"].tolist(), np.int64).reshape(-1, len(STATISTICS))
    return calibrated(statistics, found["_good"].to_numpy() == 1)


def quality(text: Column, model: QualityModel) -> Column:
    """A struct of each text's statistics, ``base_failed``, its anomaly ``score`` and ``kept``."""
    fields = ", ".join(f"{name} bigint" for name in STATISTICS)

    @F.arrow_udf(f"{fields}, base_failed boolean, score double, kept boolean")
    def judge(texts: pa.Array) -> pa.Array:
        statistics = statistics_of(texts)
        failed, scores = failed_rules(statistics), model.scores(statistics)
        columns = [*statistics.T, failed, scores, ~failed & (scores < model.threshold)]
        return pa.StructArray.from_arrays([pa.array(c) for c in columns], [*STATISTICS, "base_failed", "score", "kept"])

    return judge.asNondeterministic()(text)


def judged_documents(docs: DataFrame, labels: DataFrame, name: str = "_quality") -> DataFrame:
    """``docs`` with a last column ``name`` (see ``quality``).

    A NULL or empty text has no words and fails the rules.  Without labels of
    both kinds only the rules reject.  Every row is judged, repeated ones alike.
    """
    return docs.withColumn(name, quality(F.col("text"), fit_quality(docs, labels)))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's rule statistics and whether it is kept."""
    judged = judged_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score"]
    return judged.select("doc_id", *[f"_quality.{name}" for name in names])
