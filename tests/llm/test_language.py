"""Test language identification against a reference backoff model and held-out texts. Languages are synthetic."""

import math
import random
import zlib
from collections import Counter

import pytest
import regex

from deedflow.llm import language, queries
from tests.llm.support import documents

NGRAM_ORDERS = (0, 4, 3, 2, 1)
SYLLABLES = {
    "aa": ["ka", "lo", "mi", "É"],
    "bb": ["ka", "zu", "ßt", "語"],
    "cc": ["lo", "zu", "x"],
}


def features(word: str, order: int) -> list[str]:
    padded = f" {word} " if order > 1 else word
    return (
        [padded[i : i + order] for i in range(len(padded) - order + 1)]
        if order
        else [word]
    )


def extract_words(text: str | None) -> list[str]:
    return regex.findall(r"\p{L}+", (text or "").lower())


def reference_scores(text: str, training_rows: list[tuple]) -> dict[str, float]:
    counts = {(lang, order): Counter() for lang in SYLLABLES for order in NGRAM_ORDERS}
    for _, sample, lang in training_rows:
        for order in NGRAM_ORDERS:
            counts[lang, order].update(
                f for w in extract_words(sample) for f in features(w, order)
            )
    frequencies = {
        key: {f: n / c.total() for f, n in c.items()} for key, c in counts.items()
    }

    totals = dict.fromkeys(SYLLABLES, 0.0)
    for word in extract_words(text):
        for order in NGRAM_ORDERS:
            tables = {lang: frequencies[lang, order] for lang in SYLLABLES}
            if known := [
                f for f in features(word, order) if any(f in t for t in tables.values())
            ]:
                unseen_prob = min(min(table.values()) for table in tables.values()) / 2
                for lang, table in tables.items():
                    totals[lang] += sum(
                        math.log(table.get(f, unseen_prob)) for f in known
                    ) / len(known)
                break
    likelihoods = {
        lang: math.exp(total / len(extract_words(text)))
        for lang, total in totals.items()
    }
    return {
        lang: value / sum(likelihoods.values()) for lang, value in likelihoods.items()
    }


def generate_text(
    rng: random.Random, lang: str, num_words: int, num_syllables: int
) -> str:
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=num_syllables)) for _ in range(num_words)
    )
    return "".join(word + rng.choice([" ", ". ", "-", "\xa01"]) for word in words)


def collect_predictions(spark, model, texts: list) -> list[tuple]:
    rows = (
        documents(spark, enumerate(texts))
        .select("doc_id", model.predict("text"))
        .collect()
    )
    return [tuple(prediction) for _, prediction in sorted(rows)]


def test_unseen_words_back_off_to_shorter_ngrams(spark):
    rng = random.Random(8)
    training_rows = [
        (1, generate_text(rng, lang, 20, 2), lang)
        for lang in SYLLABLES
        for _ in range(3)
    ]
    ignored_rows = [(None, "qqq", None), (2, None, "aa"), (3, "123", "dd")]
    model = language.fit(documents(spark, training_rows + ignored_rows, "lang string"))

    texts = [
        generate_text(rng, lang, 3, num_syllables)
        for lang in SYLLABLES
        for num_syllables in (1, 2, 5)
    ]
    texts += ["qzuq", "q語q", "qqq", "q" * 100_000 + " xx"]
    for text, (lang, score) in zip(
        texts, collect_predictions(spark, model, texts), strict=True
    ):
        scores = reference_scores(text, training_rows)
        assert (lang, score) == (
            max(scores, key=scores.get),
            pytest.approx(max(scores.values())),
        )
    assert (
        collect_predictions(spark, model, [None, "", "12 ?! \u0301"])
        == [("und", 0)] * 3
    )


def test_fit_keeps_most_frequent_features_up_to_max_features(spark):
    rows = [(1, "a a a b b c d", "aa"), (2, "x x x y z", "bb")]
    model = language.fit(documents(spark, rows, "lang string"), max_features=4)
    assert sorted(model.orders[0].features.to_pylist()) == ["a", "b", "x"]
    assert all(len(order.features) <= 4 for order in model.orders.values())


def test_empty_model_predicts_undetermined(spark):
    model = language.fit(documents(spark, [], "lang string"))
    assert collect_predictions(spark, model, ["words"]) == [("und", 0)]


def test_held_out_accuracy_meets_threshold(spark, given_dir, given_documents):
    rows = {row.doc_id: row for row in queries.languages(spark, given_dir).collect()}
    assert len(rows) == len(given_documents) and all(
        0 <= row.score <= 1 for row in rows.values()
    )
    held_out = [
        doc
        for doc in given_documents
        if zlib.crc32(str(doc["doc_id"]).encode()) % 4 == 2
    ]
    assert {doc["doc_id"] for doc in held_out} == {
        doc_id for doc_id, row in rows.items() if row.held_out
    }
    assert sum(
        rows[doc["doc_id"]].lang_pred == doc["lang"] for doc in held_out
    ) >= 0.97 * len(held_out)
