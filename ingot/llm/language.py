"""Language identification by letter n-grams and language bit masks.

The filter answers for every n-gram at once which languages use it.  It is a
set of Bloom filters, one per language, stored bit-sliced: each slot holds one
bit per language, and the AND of an n-gram's slots is the mask of all languages
that contain it.  A text's n-grams vote with their masks; each language's count
is corrected for the share of false positives that its filter gives, and the
largest corrected count decides.

The n-grams are learnt from labelled documents: counted by Spark per language,
and kept for a language where they are frequent in it, compared with the rest.

Votes only tell languages from each other.  Whether a text is in the language
found at all shows in the share of its n-grams that are usual there.  A second
filter holds each language's usual n-grams, whatever other languages there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ingot.llm.batches import filled, slices
from ingot.sources.tables import read_table

UNKNOWN = "und"
# Labelled documents to learn from, for each language.
ROWS_PER_LANGUAGE = 4_000
# N-grams kept for each language, the most frequent first.
GRAMS_PER_LANGUAGE = 20_000
SLOT_BITS = 18
HASHES = 2
# A language contains an n-gram if its share there is at least this part of the greatest share.
LEAST_PART = 0.3
# The most frequent n-grams of a language, up to this part of its text, are usual there.
USUAL_PART = 0.9

# N-grams take some 60 times the memory of their text, so texts are read in slices of about this many bytes.
SLICE_BYTES = 1 << 20

_MIX = tuple(np.uint64(m) for m in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9))


@lru_cache(maxsize=1)
def letter_table() -> np.ndarray:
    """Each code point's lower-case letter, or 0 for all that is no letter."""
    table = np.zeros(0x110000, np.uint32)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            low = char.lower()
            table[code] = ord(low) if len(low) == 1 else code
    return table


def text_grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all three-letter windows, the text each comes from, and which texts have letters.

    A stretch without letters counts as one blank, so windows tell the starts
    and ends of words; a text starts and ends with a blank.
    """
    strings = texts.to_pylist()
    sizes = np.fromiter(map(len, strings), np.int64, len(strings)) + 2
    joined = "".join(f" {s} " for s in strings)
    letters = letter_table()[np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)]
    owner = np.repeat(np.arange(len(strings), dtype=np.int32), sizes)
    shown = letters > 0
    keep = shown.copy()
    keep[1:] |= shown[:-1]
    keep[:1] = True
    # Blanks: the one after each word, and the first of a text.
    keep[np.cumsum(sizes) - sizes] = True
    letters, owner = letters[keep].astype(np.uint64), owner[keep]
    a, b, c = letters[:-2], letters[1:-1], letters[2:]
    whole = (owner[:-2] == owner[2:]) & (b > 0) | (owner[:-2] == owner[2:]) & (a > 0) & (c > 0)
    with np.errstate(over="ignore"):
        grams = (a * _MIX[0] ^ b * _MIX[1]) * _MIX[2] + c * _MIX[0]
    return grams[whole], owner[:-2][whole], np.bincount(owner[letters > 0], minlength=len(strings)) > 0


def slots(grams: np.ndarray) -> list[np.ndarray]:
    """The ``HASHES`` slots of each n-gram."""
    with np.errstate(over="ignore"):
        mixed = [(grams ^ grams >> np.uint64(29)) * _MIX[k] for k in range(HASHES)]
    return [(m >> np.uint64(64 - SLOT_BITS)).astype(np.int64) for m in mixed]


def bit_sliced(grams: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Slots with a bit for each set of n-gram hashes, in as many words as the sets need, and each set's rate of false positives."""
    masks = np.zeros((-(-len(grams) // 64), 1 << SLOT_BITS), np.uint64)
    for i, own in enumerate(grams):
        for slot in slots(np.asarray(own).astype(np.int64).view(np.uint64)):
            masks[i // 64, slot] |= np.uint64(1 << i % 64)
    filled_share = [np.mean(masks[i // 64] >> np.uint64(i % 64) & np.uint64(1)) for i in range(len(grams))]
    return masks, np.array(filled_share) ** HASHES


@dataclass
class LanguageFilter:
    """Bit-sliced Bloom filters of several languages; bit i of a slot, 64 to a word, belongs to ``languages[i]``.

    ``masks`` hold the n-grams that vote, ``usual_masks`` those usual in a
    language, which make up the share ``expected`` of its texts.
    """

    languages: list[str]
    masks: np.ndarray
    false_rates: np.ndarray
    usual_masks: np.ndarray
    usual_false_rates: np.ndarray
    expected: np.ndarray

    @classmethod
    def of(cls, grams: dict[str, np.ndarray], usual: dict[str, tuple[np.ndarray, float]] | None = None) -> LanguageFilter:
        """A filter from the n-gram hashes that vote for each language, and its usual ones with their share of its texts."""
        languages = sorted(grams)
        usual = usual or {k: (own, 1.0) for k, own in grams.items()}
        expected = np.array([usual[k][1] for k in languages])
        return cls(languages, *bit_sliced([grams[k] for k in languages]), *bit_sliced([usual[k][0] for k in languages]), expected)

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Each text's language and the share of the corrected votes that it has."""
        return self.judge(texts)[:2]

    def judge(self, texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """``predict``, and how usual each text's n-grams are in its language: about 1 for a text in it, near 0 for others."""
        grams, owner, lettered = text_grams(texts)
        places = slots(grams)

        def held_by(masks: np.ndarray) -> np.ndarray:
            found = masks[places[0]]
            for slot in places[1:]:
                found &= masks[slot]
            return found

        rows, total = len(texts), np.bincount(owner, minlength=len(texts))
        votes = np.zeros((rows, max(len(self.languages), 1)))
        for i, false_rate in enumerate(self.false_rates):
            if i % 64 == 0:
                found = held_by(self.masks[i // 64])
            hits = np.bincount(owner[(found >> np.uint64(i % 64) & np.uint64(1)).astype(bool)], minlength=rows)
            votes[:, i] = np.maximum(0, hits - false_rate * total) / (1 - false_rate)
        best = votes.argmax(1)
        score = votes[np.arange(rows), best] / np.maximum(votes.sum(1), 1e-9)
        known = lettered & bool(self.languages)
        names = [self.languages[b] if k else UNKNOWN for b, k in zip(best, known)]
        if not self.languages:
            return names, np.zeros(rows), np.zeros(rows)
        hits = np.zeros(rows, np.int64)
        for word, masks in enumerate(self.usual_masks):
            own = best[owner]
            usual = (held_by(masks) >> (own % 64).astype(np.uint64) & np.uint64(1)).astype(bool) & (own // 64 == word)
            hits += np.bincount(owner[usual], minlength=rows)
        false_rate = self.usual_false_rates[best]
        share = np.maximum(0, hits - false_rate * total) / (1 - false_rate) / np.maximum(total, 1)
        fit = share / np.maximum(self.expected[best], 1e-9)
        return names, np.where(known, np.minimum(score, 1.0), 0.0), np.where(known, np.minimum(fit, 1.0), 0.0)


def learn_languages(labelled: DataFrame, rows: int = ROWS_PER_LANGUAGE, grams: int = GRAMS_PER_LANGUAGE) -> LanguageFilter:
    """A filter from the ``text`` and ``lang`` of labelled documents.

    About ``rows`` documents of each language are read, chosen by a hash of
    their doc_id, and ``grams`` n-grams of each are kept.  Rows without text or
    language teach nothing.  Any number of languages can be learnt.
    """
    usable = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "text", "lang")
    sizes = {r[0]: r[1] for r in usable.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageFilter.of({})
    share = F.create_map(*[F.lit(v) for k, n in sizes.items() for v in (k, min(1.0, rows / n))])
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003
    sample = usable.where(draw < share[F.col("lang")]).select("text", "lang")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.array(batch["lang"].to_pylist(), object)
            done = 0
            for part in slices(filled(batch["text"]), SLICE_BYTES):
                found, owner, _ = text_grams(part)
                names, codes = np.unique(langs[done : done + len(part)], return_inverse=True)
                done += len(part)
                for code, name in enumerate(names):
                    gram, times = np.unique(found[codes[owner] == code], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name] * len(gram), pa.string()), pa.array(gram.view(np.int64)), pa.array(times)],
                        ["lang", "gram", "n"],
                    )

    counted = sample.mapInArrow(count, "lang string, gram bigint, n bigint").groupBy("gram", "lang").agg(F.sum("n").alias("n"))
    counted = counted.checkpoint()
    totals = {r[0]: r[1] for r in counted.groupBy("lang").agg(F.sum("n")).collect()}
    total = F.create_map(*[F.lit(v) for k in sizes for v in (k, totals.get(k, 0))])
    part = F.col("n") / total[F.col("lang")]
    greatest = counted.groupBy(F.col("gram").alias("_gram")).agg(F.max(part).alias("_greatest"))
    voting = counted.join(greatest, F.col("gram") == F.col("_gram")).where(part >= LEAST_PART * F.col("_greatest"))
    best = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")

    def first(rows: DataFrame) -> dict:
        top = rows.withColumn("_rank", F.row_number().over(best)).where(F.col("_rank") <= grams)
        found = top.select("lang", "gram", "n", "_rank").toPandas().sort_values("_rank")
        none = found.iloc[:0]
        own = dict(iter(found.groupby("lang")))
        return {k: own.get(k, none) for k in sizes}

    kept = {k: own["gram"].to_numpy(np.int64) for k, own in first(voting).items()}
    usual = {}
    for name, own in first(counted).items():
        gram, n = own["gram"].to_numpy(np.int64), own["n"].to_numpy(np.int64)
        within = np.cumsum(n) - n < USUAL_PART * totals.get(name, 0)
        # N-grams seen once tell nothing about how often new texts have them.
        usual[name] = gram[within], float(n[within & (n > 1)].sum() / max(totals.get(name, 0), 1))
    return LanguageFilter.of(kept, usual)


def language(text: Column, languages: LanguageFilter) -> Column:
    """A struct of each text's ``lang_pred``, ``score`` and ``fit``; ``und`` and 0 for a text without letters or NULL.

    ``score`` compares the language with the others, ``fit`` tells how far the text is in it.
    """

    @F.arrow_udf("lang_pred string, score double, fit double")
    def predict(texts: pa.Array) -> pa.Array:
        names: list[str] = []
        scores, fits = [np.zeros(0)], [np.zeros(0)]
        for part in slices(filled(texts), SLICE_BYTES):
            found, score, fit = languages.judge(part)
            names += found
            scores.append(score)
            fits.append(fit)
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(np.concatenate(scores)), pa.array(np.concatenate(fits))],
            ["lang_pred", "score", "fit"],
        )

    return predict.asNondeterministic()(text)


def held_out() -> Column:
    """One document in five, by the checksum of its id: never learnt from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def identified_documents(docs: DataFrame, name: str = "_language") -> DataFrame:
    """``docs`` with a last column ``name``, learnt from the rows that are not held out.

    Only ``text`` decides a row's language.  Without any labelled row, and in
    an empty table, every prediction is ``und``.
    """
    return docs.withColumn(name, language(F.col("text"), learn_languages(docs.where(~held_out()))))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's predicted language and score, and whether it was held out from learning."""
    found = identified_documents(read_table(spark, folder, "documents"))
    return found.select("doc_id", held_out().alias("held_out"), "_language.lang_pred", "_language.score")
