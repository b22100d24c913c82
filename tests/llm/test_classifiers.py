"""Language and toxicity models: accuracy on texts the models have not seen, and odd rows."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pyarrow as pa
import pytest

from fallwatch.llm import language, toxicity

# Made-up words of two invented languages, and made-up stand-ins for toxic words.
PLAIN = {"aa": ["kolo", "mira", "tavo", "sile", "pamo", "rudi"], "bb": ["schwex", "thrynd", "grauft", "zwolch", "brünk"]}
TOXIC = ["grobble", "snarkle"]
EXTRA = "lang_pred string"


def _text(rng, lang, toxic=False):
    words = [rng.choice(PLAIN[lang]) + rng.choice(["", "", "an", "is"]) for _ in range(rng.randint(20, 90))]
    for _ in range(rng.randint(2, 5) * toxic):
        words.insert(rng.randrange(len(words)), rng.choice(TOXIC))
    return " ".join(words).capitalize() + "."


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    out = []
    for k in range(1500):
        lang, toxic = rng.choice(["aa", "bb"]), int(rng.random() < 0.3)
        out.append((k, _text(rng, lang, toxic), lang, toxic))
    return out


def test_language_held_out(spark, rows):
    odd = [(5000, None, "aa", ""), (5001, "", None, ""), (5002, "12 34 !?", "bb", ""), (None, "kolo mira", None, "")]
    docs = spark.createDataFrame([r[:3] + ("",) for r in rows] + odd * 2, f"doc_id long, text string, lang string, {EXTRA}")
    got = language.predict_held_out(docs).collect()
    assert len(got) == len(rows) + 8
    want = {r[0]: r[2] for r in rows} | {5000: "und", 5001: "und", 5002: "und", None: "aa"}
    assert all(r.lang_pred == want[r.doc_id] and 0 <= r.score <= 1 for r in got)
    assert sum(r.held_out for r in got) > 300
    kept = language.keep_identified(docs)
    assert kept.columns == docs.columns and kept.count() == len(rows) + 2


def test_language_without_labels(spark):
    docs = spark.createDataFrame([(1, "kolo", None)], "doc_id long, text string, lang string")
    assert language.predict_held_out(docs).first().lang_pred == "und"
    assert language.predict_held_out(docs.limit(0)).count() == 0


def test_without_labels_texts_with_letters_stay(spark):
    docs = spark.createDataFrame([(1, "kolo", None), (2, "12 !", None), (3, None, None)], "doc_id long, text string, lang string")
    assert [r.doc_id for r in language.keep_identified(docs).collect()] == [1]


def test_languages_never_learned_are_dropped(spark, rows):
    # Made-up noise, and sentences in languages that no document is labelled with.
    strange = ["Быстрая коричневая лиса прыгает через ленивую собаку каждое утро во дворе", "xkqz wrtpl mnbvc zzxk qwrtp lkjhg dfgh xcvb",
               "Η γρήγορη καφέ αλεπού πηδάει πάνω από τον τεμπέλη σκύλο κάθε πρωί"]
    docs = spark.createDataFrame([r[:3] for r in rows] + [(9000 + k, t, None) for k, t in enumerate(strange)] + [(9100, "kolo mira", None)],
                                 "doc_id long, text string, lang string")
    kept = {r.doc_id for r in language.keep_identified(docs).select("doc_id").collect()}
    assert kept == {r[0] for r in rows} | {9100}


def test_toxicity_held_out(spark, rows):
    odd = [(5000, None), (5001, ""), (5002, "!!!"), (None, "kolo")]
    docs = spark.createDataFrame([r[:2] for r in rows] + odd, "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[3], 1) for r in rows] + [(5000, None, 1), (None, 1, 1)],
                                   "doc_id long, toxic int, score int")
    got = {r.doc_id: r for r in toxicity.score_held_out(docs, labels).collect()}
    assert len(got) == len(rows) + 4
    unseen = [(r[3], got[r[0]].predicted) for r in rows if got[r[0]].held_out]
    caught = sum(p for t, p in unseen if t) / sum(t for t, _ in unseen)
    false = sum(p for t, p in unseen if not t)
    assert len(unseen) > 400 and caught > 0.9 and false <= 2
    assert all(got[k].predicted == 0 and 0 <= got[k].score <= 1 for k in (5000, 5001, 5002))


def test_toxicity_model_is_two_kneser_ney_models(spark):
    rng = random.Random(2)
    # Made-up texts of few words, so that most pairs occur in several contexts.
    texts = [(k, " ".join(rng.choice("abcdef" if k % 2 else "cdefgh") for _ in range(30)), k % 2) for k in range(40)]
    model = toxicity._estimate(spark.createDataFrame(texts, "doc_id long, text string, toxic int"))
    contexts = [defaultdict(set), defaultdict(set)]
    for _, text, toxic in texts:
        found = ["", "", *text.split()]
        for earlier, before, after in zip(found, found[1:], found[2:]):
            contexts[toxic][before, after].add(earlier)
    pairs = contexts[0].keys() | contexts[1].keys()
    vocabulary = {w for _, w in pairs}

    def rated(toxic, before, word, discount):
        """Probability in one class, from the counts alone."""
        follows = {w: len({b for b, x in contexts[toxic] if x == w}) for w in vocabulary}
        total = sum(follows.values())
        freed = 1 - sum(max(n - discount, 0) for n in follows.values()) / total
        lower = max(follows[word] - discount, 0) / total + freed * len({b for b, x in pairs if x == word}) / len(pairs)
        own = {w: len(contexts[toxic][before, w]) for w in vocabulary if (before, w) in contexts[toxic]}
        seen = max(sum(own.values()), 1)
        used = sum(max(n - discount, 0) for n in own.values()) / seen
        return max(own.get(word, 0) - discount, 0) / seen + (1 - used) * lower

    for before, word in sorted(pairs):
        got = model.mean_difference(pa.array([f"{before} {word}"]))[0] * (2 if before else 1)
        for k, discount in enumerate(toxicity.DISCOUNTS):
            want = 0.0
            for b, w in [("", before), (before, word)] if before else [("", word)]:
                ratio = math.log(rated(1, b, w, discount) / rated(0, b, w, discount))
                want += ratio if abs(ratio) >= math.log(toxicity.LEAST_RATIO) else 0
            assert got[k] == pytest.approx(want, abs=1e-9), (before, word, discount)
    for toxic in (0, 1):
        assert sum(rated(toxic, "c", w, 3.0) for w in vocabulary) == pytest.approx(1)


def test_toxicity_needs_both_classes(spark):
    docs = spark.createDataFrame([(1, "kolo")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0)], "doc_id long, toxic int")
    assert toxicity.score_held_out(docs, labels).first().score == 0
    assert toxicity.score_held_out(docs.limit(0), labels).count() == 0
