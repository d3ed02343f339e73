"""Test the quality classifier against a NumPy reference and held-out labels. Low-quality texts are synthetic."""

import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from deedflow.llm import quality, queries
from tests.compare import assert_results_equal
from tests.llm.support import documents, table

LABELS_SCHEMA = "doc_id long, label int"


def test_statistics_cover_full_text(spark):
    rows = [
        (0, "Ab Ab 12 #.\nAb Ab 12 #."),
        (1, None),
        (2, " \n"),
        (3, "é " * 600_000 + "X"),
    ]
    features = dict(quality.measure(documents(spark, rows)).collect())
    assert np.expm1(features[0][:3]) == pytest.approx([8, 66 / 18, 18 / 2.5])
    expected_ratios = [
        5.5 / 58,
        4 / 66,
        3.5 / 66,
        2 / 66,
        12 / 18,
        4 / 18,
        2 / 18,
        3 / 18,
        3 / 18,
        1 / 3,
    ]
    assert np.sin(features[0][3:]) ** 2 == pytest.approx(expected_ratios)
    assert not any(features[1] + features[2])
    assert np.expm1(features[3][0]) == pytest.approx(600_001) and features[3][3] > 0


def test_scores_match_posterior_of_two_gaussians_with_shared_mean(spark):
    rng = np.random.default_rng(0)
    num_features = len(quality.FEATURE_NAMES)
    labels = (np.arange(400) % 4 > 0).astype(int)
    points = rng.normal(size=(400, num_features)) * np.where(labels, 1, 3)[:, None]
    features_df = table(
        spark, enumerate(points.tolist()), "doc_id long, statistics array<double>"
    )
    label_rows = [
        *enumerate(labels.tolist()),
        (0, 0),
        (1, None),
        (2, 7),
        (None, 1),
        (999, 1),
    ]

    model = quality.fit(
        features_df, table(spark, label_rows, LABELS_SCHEMA), pooling=0, shrinkage=0
    )
    scores = np.array(
        sorted(features_df.select("doc_id", model.score("statistics")).collect())
    )[:, 1]

    def joint_density(class_points: np.ndarray) -> np.ndarray:
        covariance = np.cov(class_points.T, bias=True) + 1e-3 * np.diag(
            points.var(axis=0)
        )
        centered = points - class_points.mean(axis=0)
        distances = (centered @ np.linalg.inv(covariance) * centered).sum(axis=1)
        return (
            (len(class_points) + 1)
            * np.exp(-distances / 2)
            / np.sqrt(np.linalg.det(covariance))
        )

    neg_density = joint_density(points[labels == 0])
    pos_density = joint_density(points[labels == 1])
    assert scores == pytest.approx(pos_density / (neg_density + pos_density))
    assert np.mean((scores > 0.5) == labels) > 0.98


@pytest.mark.parametrize(("labels", "prior"), [([], 1 / 2), ([(1, 1)], 3 / 4)])
def test_scores_equal_prior_when_a_class_is_missing(spark, labels, prior):
    docs = documents(spark, [(1, "same"), (1, "same"), (None, None), (2, "")])
    model = quality.fit(quality.measure(docs), table(spark, labels, LABELS_SCHEMA))
    scores = docs.select(model.score(quality.extract_features("text"))).collect()
    assert [score for (score,) in scores] == pytest.approx([prior] * 4)
    assert quality.filter_by_quality(documents(spark, []), model).collect() == []


def test_filters_with_one_training_example_per_class(spark):
    rows = [(1, "A plain sentence of prose."), (2, "$$$ ### $$$ ###")]
    docs = documents(spark, rows)
    model = quality.fit(
        quality.measure(docs), table(spark, [(1, 1), (2, 0)], LABELS_SCHEMA)
    )
    assert_results_equal(
        quality.filter_by_quality(docs, model), documents(spark, rows[:1])
    )


def test_held_out_recall_meets_threshold_for_each_class(
    spark, given_dir, given_documents
):
    rows = {
        row.doc_id: row
        for row in queries.score_document_quality(spark, given_dir).collect()
    }
    assert len(rows) == len(given_documents)
    for doc_id, row in rows.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    labels = pq.read_table(f"{given_dir}/labels.parquet").to_pylist()
    for expected in (0, 1):
        class_rows = [
            rows[label["doc_id"]] for label in labels if label["quality"] == expected
        ]
        assert (
            np.mean([row.predicted == expected for row in class_rows if row.held_out])
            >= 0.9
        )
