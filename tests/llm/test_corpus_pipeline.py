"""Test each corpus pipeline stage on the output of the previous stage."""

import itertools

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from deedflow.llm.records import TokenRecords
from tests.compare import assert_results_equal
from tests.llm.support import (
    reference_hamming_pairs,
    documents,
    index_tokens,
    reference_components,
    plain_simhash,
    whitespace_tokens,
)


@pytest.fixture(scope="module")
def seen(spark, given_dir) -> dict[str, list[dict]]:
    """Run the pipeline once, capturing each stage's input by name and the output as ``result``."""
    captured = {}

    def capture_input(name, stage):
        def wrapper(spark, docs_df, *paths):
            captured[name] = docs_df.toArrow().to_pylist()
            return stage(spark, docs_df, *paths)

        return name, wrapper

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            corpus_pipeline,
            "STAGES",
            [capture_input(*s) for s in corpus_pipeline.STAGES],
        )
        captured["result"] = corpus_pipeline.run(spark, given_dir).toArrow().to_pylist()
    return captured


def ids(docs: list[dict]) -> list[int]:
    return sorted(doc["doc_id"] for doc in docs)


def windows(text: str) -> set[tuple]:
    tokens = index_tokens(text)
    return {tuple(tokens[i : i + 10]) for i in range(len(tokens) - 9)}


def test_documents_pass_through_unchanged(seen, given_documents):
    originals = {doc["doc_id"]: doc for doc in given_documents}
    for name, _ in corpus_pipeline.STAGES:
        assert all(doc == originals[doc["doc_id"]] for doc in seen[name])


def test_quality_filter_agrees_with_labels(seen, given_dir):
    retained_ids = set(ids(seen["near_duplicates"]))
    labels = pq.read_table(f"{given_dir}/labels.parquet").to_pylist()
    assert sum(
        (row["doc_id"] in retained_ids) == row["quality"] for row in labels
    ) >= 0.98 * len(labels)


def test_deduplication_keeps_min_doc_id_per_cluster(seen):
    fingerprints = {
        doc["doc_id"]: plain_simhash(doc["text"]) for doc in seen["near_duplicates"]
    }
    roots = set(
        reference_components(
            fingerprints, reference_hamming_pairs(fingerprints, 2)
        ).values()
    )
    assert ids(seen["decontamination"]) == sorted(roots) != sorted(fingerprints)


def test_decontamination_removes_only_documents_overlapping_benchmark(seen, given_dir):
    benchmark_texts = pq.read_table(f"{given_dir}/benchmark.parquet")[
        "text"
    ].to_pylist()
    benchmark_ngrams = set().union(*map(windows, benchmark_texts))
    clean_docs = [
        doc
        for doc in seen["decontamination"]
        if not windows(doc["text"]) & benchmark_ngrams
    ]
    assert ids(seen["mixing"]) == ids(clean_docs) != ids(seen["decontamination"])


def test_mixing_resamples_documents_and_preserves_token_count(seen):
    before = seen["mixing"]
    after = seen["token_records"]
    assert len(set(ids(after))) < min(len(before), len(after))
    token_counts = [
        sum(len(whitespace_tokens(doc["text"])) for doc in docs)
        for docs in (before, after)
    ]
    assert token_counts[1] == pytest.approx(token_counts[0], rel=0.03)


def test_every_mixed_row_becomes_a_token_record(seen):
    records = sorted(seen["result"], key=lambda record: record["start"])
    assert [record["doc_id"] for record in records] == ids(seen["token_records"])
    end_offsets = list(itertools.accumulate(record["n_tokens"] for record in records))
    assert [record["start"] for record in records] == [0, *end_offsets[:-1]]


def test_every_stage_handles_edge_case_rows(spark, given_dir, seen):
    longest_text = max(seen["mixing"], key=lambda doc: len(doc["text"]))["text"]
    benchmark_text = pq.read_table(f"{given_dir}/benchmark.parquet")["text"][0].as_py()
    long_row = (1, longest_text, "a")
    leaked_row = (None, benchmark_text, "a")
    null_row = (1, None, None)
    empty_row = (2, "", None)
    docs_df = documents(
        spark, [long_row, long_row, leaked_row, null_row, empty_row], "source string"
    )
    expected = [
        [long_row, long_row, leaked_row],
        [long_row, leaked_row, null_row],
        [long_row, long_row, null_row, empty_row],
    ]
    *selection_stages, (_, write_stage) = corpus_pipeline.STAGES

    for (_, stage), rows in zip(
        selection_stages, [*expected, expected[0]], strict=True
    ):
        assert_results_equal(
            stage(spark, docs_df, given_dir), documents(spark, rows, "source string")
        )
    records = write_stage(spark, docs_df, given_dir).orderBy("start").collect()
    assert [record.doc_id for record in records] == [1, 1, 1, 2, None]


def test_empty_input_produces_empty_dataset(spark, given_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        empty_table = pq.read_schema(f"{given_dir}/{name}.parquet").empty_table()
        pq.write_table(empty_table, tmp_path / f"{name}.parquet")
    output_dir = str(tmp_path / "tokens")
    assert corpus_pipeline.run(spark, str(tmp_path), output_dir).collect() == []
    assert TokenRecords(spark, output_dir).index().count() == 0
