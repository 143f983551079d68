"""Personal data in whole texts: exact patterns, and a trained tagger for what they miss.

E-mail addresses, IP addresses, card numbers and international phone numbers
follow fixed patterns with checks of their digits.  The tagger, a conditional
random field over word shapes, adds what only its form and surroundings give
away: passwords, access tokens, and phone numbers without a country code.  It
reads the surroundings of every word that holds a digit, ``@``, ``=`` or a cue
such as "password", wherever it stands in the text; its finds hold such a
character or are announced by a cue, and never replace or cut those of the
patterns.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ingot.llm.tagger import Tagger, fit
from ingot.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone", "secret")
NOTHING = "other"
# Rows of the labelled table that the tagger is trained on, at most.
EXAMPLE_ROWS = 5_000
# Words on either side that the tagger sees.
CONTEXT = 2

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# No match can start inside a run of digits, so none is tried there.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_TELLING = re.compile(r"[0-9@=]")
_CUES = "pass(?:word|wd|phrase|code)|pwd|secret|token|api[_-]?key"
_TELLING_WORD = re.compile(f"[0-9@=]|{_CUES}", re.IGNORECASE)
# What stands before a secret of letters only: "password: ", "the token is ".
_ANNOUNCED = re.compile(rf"(?:{_CUES})(?:\s*[:=]|\s+is:?)\s*[\"'<]?\Z", re.IGNORECASE)
_WORD = re.compile(r"\S+")
_NOT_DIGITS = re.compile(r"[^0-9]+")
_LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses, found from their ``@`` so that long words cost no more than short ones."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL_CHARS:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            end = domain.end()
        at = text.find("@", max(at + 1, end))


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans ``(kind, start, end)`` of the exact patterns, by kind and start."""
    found = [("email", *span) for span in emails(text)]
    for match in _IP.finditer(text):
        if all(int(part.lstrip("0")[:4] or "0") <= 255 for part in match[0].split(".")):
            found.append(("ip", *match.span()))
    for match in _CARD.finditer(text):
        digits = _NOT_DIGITS.sub("", match[0])
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(("card", *match.span()))
    for match in _PHONE.finditer(text):
        if 8 <= len(_NOT_DIGITS.sub("", match[0])) <= 15:
            found.append(("phone", *match.span()))
    return found


def surroundings(text: str) -> list[list[tuple[int, int]]]:
    """Word positions around telling characters, joined where they overlap."""
    words = [m.span() for m in _WORD.finditer(text)]
    found: list[list[tuple[int, int]]] = []
    upto = 0
    for i, (start, end) in enumerate(words):
        if _TELLING_WORD.search(text, start, end):
            first = max(i - CONTEXT, upto)
            if not found or first > upto or not upto:
                found.append([])
            found[-1] += words[first : i + CONTEXT + 1]
            upto = min(i + CONTEXT + 1, len(words))
    return found


def tagged_spans(text: str, places: list[tuple[int, int]], kinds: list[str]) -> Iterator[tuple[str, int, int]]:
    """Runs of equally tagged words, telling or announced, without the marks around them."""
    i = 0
    while i < len(places):
        j = i + 1
        while j < len(places) and kinds[j] == kinds[i]:
            j += 1
        if kinds[i] != NOTHING:
            start, end = places[i][0], places[j - 1][1]
            while start < end and text[start] in "\"'<[{":
                start += 1
            while start < end and text[end - 1] in "\"'>]}.,;:!?":
                end -= 1
            if _TELLING.search(text, start, end) or start < end and _ANNOUNCED.search(text[max(0, start - 30) : start]):
                yield kinds[i], start, end
        i = j


def all_spans(texts: list[str], tagger: Tagger) -> list[list[tuple[str, int, int, bool]]]:
    """For each text its spans ``(kind, start, end, by_pattern)``, by kind and start."""
    telling = [i for i, text in enumerate(texts) if _TELLING_WORD.search(text)]
    found: list[list[tuple[str, int, int, bool]]] = [[] for _ in texts]
    owners, places = [], []
    for i in telling:
        found[i] = [(*span, True) for span in pattern_spans(texts[i])]
        own = surroundings(texts[i])
        owners += [i] * len(own)
        places += own
    words = [[texts[i][a:b] for a, b in own] for i, own in zip(owners, places)]
    for i, own, kinds in zip(owners, places, tagger.decode(words)):
        for kind, start, end in tagged_spans(texts[i], own, kinds):
            if not any(known and a < end and start < b for _, a, b, known in found[i]):
                found[i].append((kind, start, end, False))
    return [sorted(own, key=lambda s: (KINDS.index(s[0]), s[1:])) for own in found]


def example_table(spark: SparkSession, rows: int = 1_500, seed: int = 5) -> DataFrame:
    """A small labelled table of made-up word sequences: ``words`` and their ``kinds``."""
    rng = random.Random(seed)
    digits = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    pick = lambda chars, n: "".join(rng.choice(chars) for _ in range(n))
    hexadecimal, capitals = "0123456789abcdef", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    plain = lambda: pick("aeionrstlü", rng.randint(1, 11)).capitalize()[rng.random() > 0.2 :] + rng.choice(["", "", "", ",", "."])
    secret = lambda: pick(rng.choice([hexadecimal, hexadecimal + capitals]), rng.randint(14, 44))
    cue = lambda: rng.choice(["password", "Password", "passwd", "secret", "api_key", "token"])
    letters = lambda: pick(string.ascii_lowercase + rng.choice(["", string.ascii_uppercase]), rng.randint(6, 20))
    findings = (
        lambda: [(rng.choice(["password", "passwd", "secret", "api_key", "token"]) + "=" + secret(), "secret")],
        lambda: [(rng.choice(["password", "token", "secret", "api_key"]), NOTHING), ("=", NOTHING), (f'"{secret()}"', "secret")],
        lambda: [(cue() + rng.choice(":="), NOTHING), (letters(), "secret")],
        lambda: [(cue(), NOTHING), (rng.choice(["is", "is:", ":", "="]), NOTHING), (letters(), "secret")],
        lambda: [("AKIA" + pick(capitals, 16), "secret")],
        lambda: [(pick("abcdefgh", rng.randint(3, 9)) + f".{digits(2)}@mail{digits(1)}.example.com", "email")],
        lambda: [(".".join(str(rng.randint(1, 255)) for _ in range(4)), "ip")],
        lambda: [("4" + digits(15), "card")],
        lambda: [(digits(4), "card") for _ in range(4)],
        lambda: [("+1", "phone"), (f"({digits(3)})", "phone"), (f"{digits(3)}-{digits(4)}", "phone")],
        lambda: [(f"({digits(3)})", "phone"), (f"{digits(3)}-{digits(4)}", "phone")],
        lambda: [(f"{digits(3)}-{digits(3)}-{digits(4)}", "phone")],
    )
    ordinary = (
        lambda: [(cue(), NOTHING), (plain(), NOTHING), (plain(), NOTHING)],
        lambda: [("version", NOTHING), (f"{digits(1)}.", NOTHING)],
        lambda: [("Version", NOTHING), (f"{digits(1)}.{digits(1)}.", NOTHING)],
        lambda: [(plain() + rng.choice(["%%%", "###", "$$$", "!!"]), NOTHING) for _ in range(3)],
        lambda: [("BY-NC", NOTHING), (f"{digits(1)}.{digits(1)}.", NOTHING)],
        lambda: [(str(rng.randint(1, 30_000)) + rng.choice(["", ",", "."]), NOTHING)],
        lambda: [(f"{digits(4)}-{digits(2)}-{digits(2)}", NOTHING)],
        lambda: [(f"{digits(2)}:{digits(2)}", NOTHING)],
        lambda: [("x", NOTHING), ("=", NOTHING), (digits(2), NOTHING)],
        lambda: [(f"{pick('abcde', 4)}{digits(1)}", NOTHING)],
        lambda: [(f"{pick('abcde', 4)}={pick('abcde', 3)}", NOTHING)],
        lambda: [(f"{digits(2)}%", NOTHING)],
        lambda: [(f"${digits(3)}.{digits(2)}", NOTHING)],
        lambda: [(f"@{pick('abcdef', 6)}", NOTHING)],
    )
    made = []
    for i in range(rows):
        chosen = rng.choice(findings if i % 2 else ordinary)()
        around = lambda: [(plain(), NOTHING) for _ in range(rng.randint(0, CONTEXT))]
        sequence = around() + chosen + around()
        made.append(([w for w, _ in sequence], [k for _, k in sequence]))
    return spark.createDataFrame(made, "words array<string>, kinds array<string>")


def fit_tagger(examples: DataFrame, rows: int = EXAMPLE_ROWS) -> Tagger:
    """A tagger trained on at most ``rows`` rows of a labelled table (see ``example_table``)."""
    table = examples.select("words", "kinds").limit(rows).collect()
    return fit([r[0] for r in table], [r[1] for r in table])


def personal_spans(text: Column, tagger: Tagger) -> Column:
    """Each text's personal data: an array of kind, start, end (code points, end exclusive) and by_pattern.

    A NULL or empty text has none.
    """

    @F.arrow_udf("array<struct<kind: string, start: int, end: int, by_pattern: boolean>>")
    def find(texts: pa.Array) -> pa.Array:
        spans = all_spans([t or "" for t in texts.to_pylist()], tagger)
        names = ("kind", "start", "end", "by_pattern")
        return pa.array(
            [[dict(zip(names, s)) for s in own] for own in spans],
            pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("by_pattern", pa.bool_())])),
        )

    return find.asNondeterministic()(text)


def redacted(text: Column, tagger: Tagger) -> Column:
    """The text with each piece of personal data replaced by its kind in brackets; NULL stays NULL."""

    @F.arrow_udf("string")
    def hide(texts: pa.Array) -> pa.Array:
        strings = texts.to_pylist()
        result = []
        for text, spans in zip(strings, all_spans([t or "" for t in strings], tagger)):
            parts, upto = [], 0
            for kind, start, end, _ in sorted(spans, key=lambda s: s[1:3]):
                if start >= upto:
                    parts += [text[upto:start], f"[{kind}]"]
                upto = max(upto, end)
            result.append(text if text is None else "".join([*parts, text[upto:]]))
        return pa.array(result, pa.string())

    return hide.asNondeterministic()(text)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how much of each pattern's kind it holds, a digest of those spans, and all spans."""
    docs = read_table(spark, folder, "documents")
    found = docs.select("doc_id", personal_spans(F.col("text"), fit_tagger(example_table(spark))).alias("_spans"))
    base = F.filter("_spans", lambda s: s["by_pattern"])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    number = lambda kind: F.size(F.filter("_spans", lambda s: s["by_pattern"] & (s["kind"] == kind)))
    counts = [number(kind).cast("bigint").alias(f"n_{kind}") for kind in ("email", "ip", "card", "phone")]
    return found.select(
        "doc_id", *counts, F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col("_spans")).alias("spans")
    )
