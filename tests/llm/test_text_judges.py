"""Quality rules, language identification and personal data, on texts made up for the tests."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

import corpus_pipeline
from ingot.llm import language, personal_data, quality
from ingot.llm.tagger import fit


def plain_repeats(words):
    windows = list(zip(words, words[1:], words[2:]))
    again = Counter(windows)
    return len({i + k for i, w in enumerate(windows) if again[w] > 1 for k in range(3)})


def test_statistics_match_plain_counts():
    rng = random.Random(3)
    for _ in range(200):
        text = "".join(rng.choice(["a ", "b ", "é ", "#", "\n", "\t", "c\x1c", "B "]) for _ in range(rng.randint(0, 60)))
        words = [w for w in re.split("[\x20\x09-\x0d]+", text) if w]
        lines = [line for line in text.split("\n") if re.search("[^\x20\x09-\x0d]", line)]
        got = dict(zip(quality.STATISTICS, quality.text_statistics(text)))
        assert got["n_words"] == len(words)
        assert got["word_chars"] == sum(map(len, words))
        assert got["n_symbols"] == text.count("#")
        assert got["n_dup_lines"] == len(lines) - len(set(lines))
        assert got["n_repeat_words"] == plain_repeats(words)


def sentence(rng, parts, words=80):
    return " ".join("".join(rng.choice(parts) for _ in range(rng.randint(1, 3))) for _ in range(words))


def test_quality_learns_from_labels(spark):
    rng = random.Random(1)
    parts = ["an", "the", "re", "ing", "to"]
    good = [re.sub(" (?=[at]\\w*g)", ", ", sentence(rng, parts, rng.randint(60, 200))).capitalize() + "." for _ in range(900)]
    bad = [re.sub(" ", "%%% ", sentence(rng, parts, rng.randint(60, 200))) for _ in range(60)]
    rows = list(enumerate(good + bad + [None, "", "few words"]))
    docs = spark.createDataFrame([(i, t, True) for i, t in rows], "doc_id long, text string, kept boolean")
    labels = spark.createDataFrame([(i, int(i < 900)) for i, _ in rows[:960:2]] + [(1, None)], "doc_id long, quality int")
    judged = {r.doc_id: r._quality for r in quality.judged_documents(docs, labels).collect()}
    held_out = [i for i in range(960) if i % 2]
    right = sum(judged[i].kept == (i < 900) for i in held_out)
    assert right >= 0.97 * len(held_out)
    assert all(judged[i].base_failed and not judged[i].kept for i in (960, 961, 962))
    unlabelled = quality.judged_documents(docs, labels.limit(0)).where("_quality.kept").count()
    assert unlabelled == 960
    assert quality.judged_documents(docs.limit(0), labels).count() == 0


def test_language_of_held_out_documents(spark):
    rng = random.Random(2)
    syllables = {"aa": ["ka", "lo", "mi"], "bb": ["str", "end", "ich"], "cc": ["éa", "ou", "ñe"]}
    rows = [(i, sentence(rng, syllables[k], 30), k, "x") for i, k in enumerate(rng.choices(list(syllables), k=400))]
    rows += [(400, None, "aa", "x"), (401, "12 %% 3", "aa", "x"), (402, "ka lo mi " * 30_000, None, "x"), (3, rows[3][1], rows[3][2], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
    found = language.identified_documents(docs).withColumn("out", language.held_out()).collect()
    assert len(found) == len(rows)
    out = [r for r in found if r.out and r.doc_id < 400]
    assert len(out) > 40 and sum(r._language.lang_pred == r.lang for r in out) >= 0.97 * len(out)
    by_id = {r.doc_id: r._language for r in found}
    assert by_id[400].lang_pred == by_id[401].lang_pred == "und"
    assert by_id[402].lang_pred == "aa" and all(0 <= r._language.score <= 1 for r in found)
    none = language.identified_documents(docs.withColumn("lang", docs.lang.substr(99, 1)).where("lang > ''"))
    assert none.count() == 0


@pytest.mark.parametrize("dialects", [1, 7])
def test_only_documents_in_a_learnt_language_stay(spark, dialects):
    rng = random.Random(5)
    syllables = {"aa": ["ka", "lo", "mi", "ta"], "bb": ["str", "end", "ich", "un"]}
    clean = [(i, sentence(rng, syllables[k], 40), f"{k}{i % dialects}") for i, k in enumerate(rng.choices(list(syllables), k=600))]
    # Foreign and random texts, made up for the test.
    foreign = [
        "Wczoraj wieczorem poszliśmy całą rodziną nad rzekę, żeby zobaczyć zachód słońca.",
        "Eilen illalla menimme koko perheen kanssa joelle katsomaan auringonlaskua.",
        *(sentence(rng, "abcdefghijklmnopqrstuvwxyz") for _ in range(20)),
        "12 %% 3",
        None,
    ]
    docs = spark.createDataFrame(clean + [(1000 + i, t, None) for i, t in enumerate(foreign)], "doc_id long, text string, lang string")
    kept = corpus_pipeline.documents_in_a_language(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == list(range(600))


def test_more_than_sixty_languages_share_a_slot():
    grams = {f"l{i:02}": language.text_grams(pa.array([chr(0x4E00 + 9 * i) * 3 + " " + chr(0x4E03 + 9 * i) * 3]))[0].view("i8") for i in range(64)}
    names, scores = language.LanguageFilter.of(grams).predict(pa.array([chr(0x4E00 + 9 * 63) * 3]))
    assert names == ["l63"] and scores[0] > 0.5


def test_two_hundred_languages(spark):
    rng = random.Random(7)
    # Each made-up language has letters of its own beside two that all share.
    syllables = [[chr(0x4E00 + 5 * i + j) + rng.choice("ab") for j in range(5)] for i in range(200)]
    rows = [(6 * i + j, sentence(rng, own, 25), f"l{i:03}") for i, own in enumerate(syllables) for j in range(6)]
    found = language.identified_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert len({r.lang for r in found}) == 200
    assert sum(r._language.lang_pred == r.lang for r in found) >= 0.99 * len(found)


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            checks = {
                "email": True,
                "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else False,
                "card": 16 <= len(digits) <= 19 and personal_data.passes_luhn(digits),
                "phone": 8 <= len(digits) <= 15,
            }
            if checks[kind]:
                yield kind, *m.span()


def test_patterns_match_plain_expressions():
    rng = random.Random(4)
    parts = ["a.b@", "x-y.com", "@", ".", "1", "25", "300", "+1", " ", "-", "(2)", "4532015112830366", "é", "a@b", "\n", "0.0.0.0"]
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(1, 14)))
        assert personal_data.pattern_spans(text) == list(plain_spans(text)), text


def test_tagger_finds_what_patterns_miss(spark):
    table = personal_data.example_table(spark)
    rows = [(r.words, r.kinds) for r in table.collect()]
    tagger = fit([w for w, _ in rows[:1100]], [k for _, k in rows[:1100]])
    decoded = tagger.decode([w for w, _ in rows[1100:]])
    assert sum(d == k for d, (_, k) in zip(decoded, rows[1100:])) >= 0.95 * len(decoded)
    # Made-up credentials and numbers.
    texts = ["the password=8f3c2a9b1d7e6f5a40 is old", "call (212) 555-0187 now", "write to a.b@mail.example.com, ok", None, "", "version 3.", "x" * 300_000 + " 7"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    clean = [r[0] for r in docs.select(personal_data.redacted(docs.text, tagger)).collect()]
    assert clean == ["the [secret] is old", "call [phone] now", "write to [email], ok", None, "", "version 3.", texts[-1]]


def test_secrets_of_letters_after_a_cue(spark):
    tagger = personal_data.fit_tagger(personal_data.example_table(spark))
    far = "plain words " * 500
    # Made-up credentials.
    texts = [f"{far}my password: correcthorse, {far}", "The token is QwertyAsdf.", 'secret = "opensesame"', "Password reset page", "a secret garden is open", "the password is", f"{far}token of thanks {far}"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    clean = [r[0] for r in docs.orderBy("doc_id").select(personal_data.redacted(docs.text, tagger)).collect()]
    assert clean == [f"{far}my password: [secret], {far}", "The token is [secret].", 'secret = "[secret]"', *texts[3:]]
    assert docs.limit(0).select(personal_data.redacted(docs.text, tagger)).count() == 0
