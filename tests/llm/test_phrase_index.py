"""Test phrase and proximity search against a brute-force reference. All texts are synthetic."""

import random
from collections import Counter

import pytest

from deedflow.llm import queries, statements
from deedflow.llm.phrase_index import (
    PhraseIndex,
    measure_contamination,
    drop_contaminated,
)
from tests.compare import assert_results_equal
from tests.llm.support import documents, index_tokens, run_sql, table

ITEMS_SCHEMA = "item_id long, text string"


def random_text(rng: random.Random, max_words: int) -> str:
    words = rng.choices(
        ["a", "B", "b", "c1", "É", "é"], [6, 2, 2, 2, 1, 1], k=max_words
    )
    suffix = words[rng.randrange(max_words) :]
    return "".join(word + rng.choice([" ", ", ", "_", "\n"]) for word in suffix)


RNG = random.Random(2)
DOCS = [(n, random_text(RNG, 40)) for n in range(40)] + [
    (40, None),
    (41, ""),
    (42, "?!"),
    (43, "a"),
]
TEST_ITEMS = [(n, random_text(RNG, 7)) for n in range(25)] + [
    (25, None),
    (26, "a b unseen a b"),
]


def minimal_matches(
    words: list[str], phrase: list[str], slop: int
) -> list[tuple[int, int]]:
    def contains_phrase(start: int, end: int) -> bool:
        remaining = iter(words[start:end])
        return all(word in remaining for word in phrase)

    return [
        (start, end)
        for start in range(len(words))
        for end in range(
            start + len(phrase), min(len(words), start + len(phrase) + slop) + 1
        )
        if contains_phrase(start, end)
        and not contains_phrase(start + 1, end)
        and not contains_phrase(start, end - 1)
    ]


def reference_passages(
    text: str, item: str, window: int | None, slop: int
) -> list[tuple]:
    doc_tokens = index_tokens(text)
    item_tokens = index_tokens(item)
    width = min(window or len(item_tokens), len(item_tokens))
    phrases = [
        item_tokens[i : i + width]
        for i in range(len(item_tokens) - width + 1)
        if item_tokens
    ]
    merged = []
    for start, end in sorted(
        m for phrase in phrases for m in minimal_matches(doc_tokens, phrase, slop)
    ):
        exact = end - start == width
        if merged and start < merged[-1][1]:
            start, prev_end, prev_exact = merged.pop()
            end = max(end, prev_end)
            exact = exact or prev_exact
        merged.append((start, end, exact))
    return merged


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory) -> PhraseIndex:
    path = str(tmp_path_factory.mktemp("phrases") / "index")
    PhraseIndex.build(documents(spark, DOCS), segment_bytes=200).save(path)
    return PhraseIndex.load(spark, path)


@pytest.mark.parametrize(("window", "slop"), [(None, 0), (4, 0), (None, 3), (3, 2)])
def test_search_matches_brute_force_passages(spark, index, window, slop):
    actual = index.search(
        table(spark, TEST_ITEMS, ITEMS_SCHEMA), window, slop, segment_bytes=60
    )
    expected = [
        (doc_id, item_id, *passage)
        for doc_id, text in DOCS
        for item_id, item in TEST_ITEMS
        for passage in reference_passages(text, item, window, slop)
    ]
    assert {passage[-1] for passage in expected} == {True, not slop}
    assert sorted(actual.drop("text_hash").collect()) == sorted(expected)


def test_contamination_is_measured_per_row_with_duplicate_and_null_ids(spark):
    leaked_text = "one two three"
    rows = [
        (1, leaked_text),
        (1, leaked_text),
        (1, "clean"),
        (None, leaked_text),
        (None, None),
        (2, "one two"),
    ]
    rows += [(3, "three"), (4, "x " * 200_000 + "One, two; THREE four")]
    items = table(
        spark,
        [(7, leaked_text), (7, leaked_text), (None, "three four"), (8, "")],
        ITEMS_SCHEMA,
    )
    docs = documents(spark, rows).coalesce(1)

    report = measure_contamination(PhraseIndex.build(docs), items).collect()
    assert Counter((*row[:3], *row.item_ids) for row in report) == Counter(
        [
            (1, 3, 3, 7),
            (1, 3, 3, 7),
            (1, 1, 0),
            (None, 3, 3, 7),
            (None, 0, 0),
            (2, 2, 0),
            (3, 1, 0),
        ]
        + [(4, 200_004, 4, 7)]
    )
    assert_results_equal(
        drop_contaminated(docs, items), documents(spark, [rows[2], *rows[4:7]])
    )


def test_empty_tables_return_no_hits(spark, index):
    report = measure_contamination(index, table(spark, [], ITEMS_SCHEMA)).collect()
    assert [row.n_hit for row in report] == [0] * len(DOCS)
    empty_index = PhraseIndex.build(documents(spark, []))
    assert (
        measure_contamination(
            empty_index, table(spark, TEST_ITEMS, ITEMS_SCHEMA)
        ).collect()
        == []
    )


def test_query_matches_reference_sql(spark, given_dir):
    expected = run_sql(
        statements.BENCHMARK_CONTAMINATION_SQL, given_dir, "documents", "benchmark"
    )
    assert any(expected["contaminated"].to_pylist())
    assert_results_equal(
        queries.measure_benchmark_contamination(spark, given_dir), expected
    )
