"""PII detection using weak supervision, with no labelled training data.

1. :func:`find_candidate_spans` extracts spans and applies regex, gazetteer and context labelers.
2. :func:`fit` estimates each labeler's accuracy by expectation-maximisation, based on labeler
   agreement across the corpus, and converts the votes into probabilistic labels.
3. A logistic regression classifier is trained on those labels with additional span and context
   features, so it can detect spans on which every labeler abstains.

See Ratner et al., "Data Programming: Creating Large Training Sets, Quickly" (2016). Only offsets,
votes and hashed features are stored, never the raw PII values.
"""

import dataclasses
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, inline, lit, pmod, xxhash64

from deedflow.llm import arrays
from deedflow.llm.frames import text_or_empty
from deedflow.llm.pii_labelers import (
    KINDS,
    LABELERS,
    Span,
    extract_span_features,
    find_spans,
    apply_labelers,
)
from deedflow.sources.folders import stored

_KIND_INDICES = {kind: index for index, kind in enumerate(KINDS)}
# A vote pattern is a PII kind plus one vote per labeler. The "ballot" field stores it as a flat
# index into an array of this shape.
_VOTE_PATTERN_SHAPE = (len(KINDS), *[3] * len(LABELERS))
_NUM_FEATURES = 2**18
_SPAN_FIELDS = "kind: string, start: long, end: long, certain: boolean"
_CANDIDATE_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "certain": pa.bool_(),
        "ballot": pa.int32(),
        "features": pa.list_(pa.int32()),
    }
)

# Prior on each labeler's accuracy, and the strength of that prior as a pseudocount of votes.
_PRIOR_ACCURACY, _PRIOR_VOTES = 0.9, 20
_EM_STEPS = 100
_TRAINING_STEPS = 150
_LEARNING_RATE = 0.5
_PENALTY = 1.0


@dataclasses.dataclass(frozen=True)
class SpanModel:
    """Fitted labeler ``accuracies`` per PII kind, and the classifier weights."""

    accuracies: np.ndarray
    ballot_weights: np.ndarray
    feature_weights: np.ndarray

    def spans(self, candidates: Column | str, threshold: float = 0.75) -> Column:
        """Score the output of :func:`find_candidate_spans` and return the predicted PII spans.

        A span is kept if it is ``certain`` or its ``probability`` is at least ``threshold``.
        """

        @arrow_udf(f"array<struct<{_SPAN_FIELDS}, probability: double>>")
        def classify_spans(spans_per_doc: pa.Array) -> pa.Array:
            spans = spans_per_doc.flatten()
            feature_logits = self.feature_weights[
                arrays.to_padded_matrix(spans.field("features"))
            ].sum(axis=1)
            vote_logits = self.ballot_weights[spans.field("ballot").to_numpy()]
            fields = {
                name: spans.field(name) for name in ("kind", "start", "end", "certain")
            }
            fields["probability"] = pa.array(_sigmoid(vote_logits + feature_logits))
            offsets = arrays.lengths_to_offsets(
                pc.list_value_length(spans_per_doc).to_numpy()
            )
            return arrays.to_list_array(
                pa.record_batch(fields).to_struct_array(), offsets
            )

        return F.filter(
            classify_spans(candidates),
            lambda span: span.certain | (span.probability >= threshold),
        )


def find_candidate_spans(text: Column | str) -> Column:
    """Return the candidate PII spans in the full text, sorted by start, then ``KINDS`` order."""

    @arrow_udf(f"array<struct<{_SPAN_FIELDS}, ballot: int, features: array<int>>>")
    def propose_spans(texts: pa.Array) -> pa.Array:
        text_chunks = (
            texts[chunk].to_pylist() for chunk in arrays.chunk_texts(texts, 2**20)
        )
        span_chunks = (
            pa.array(map(_extract_candidates, chunk), pa.list_(_CANDIDATE_TYPE))
            for chunk in text_chunks
        )
        return pa.concat_arrays(span_chunks)

    return propose_spans(text_or_empty(text))


def fit(candidates_df: DataFrame, samples_per_pattern: int = 2000) -> SpanModel:
    """Fit a :class:`SpanModel` on the ``candidates`` column. The input is scanned twice.

    Labeler accuracies are estimated from all spans. The classifier is trained on a hash-based
    stratified sample of about ``samples_per_pattern`` distinct spans for each of the 270 vote
    patterns (combinations of kind and votes), so rare patterns are not downsampled.
    """
    spans = candidates_df.select(inline("candidates")).select("ballot", "features")
    counts = np.zeros(np.prod(_VOTE_PATTERN_SHAPE))
    for vote_pattern, count in spans.groupBy("ballot").count().collect():
        counts[vote_pattern] = count
    accuracies, log_odds = estimate_accuracies(counts.reshape(_VOTE_PATTERN_SHAPE))

    hash_bucket = pmod(
        xxhash64("features"), lit(counts.astype(np.int64).tolist())[col("ballot")]
    )
    sample = spans.filter(hash_bucket < samples_per_pattern).distinct().toArrow()
    vote_patterns = sample["ballot"].to_numpy()
    features = arrays.to_padded_matrix(sample["features"])
    order = np.lexsort((*features.T, vote_patterns))
    return SpanModel(
        accuracies,
        *_train_classifier(vote_patterns[order], features[order], log_odds.ravel()),
    )


def detect_pii(
    docs: DataFrame, threshold: float = 0.75, samples_per_pattern: int = 2000
) -> DataFrame:
    """Fit a model on ``docs`` and return ``doc_id`` and the detected ``spans`` for each row.

    Each span has a ``kind``, ``start`` and exclusive ``end`` offsets in code points, a
    ``probability``, and a ``certain`` flag set when its format alone identifies it. Emails, IPv4
    addresses, card numbers and international phone numbers are certain, and are kept regardless of
    the model score. Null or empty text yields no spans. Every input row produces an output row,
    including rows with null or duplicate ids. Other columns are ignored.
    """
    candidates_df = stored(
        docs.select("doc_id", find_candidate_spans("text").alias("candidates"))
    )
    model = fit(candidates_df, samples_per_pattern)
    return candidates_df.select(
        "doc_id", model.spans("candidates", threshold).alias("spans")
    )


def estimate_accuracies(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimate labeler accuracies per kind and the PII log odds of each vote pattern using EM.

    ``counts`` has one axis for the kind and one per labeler for the votes -1, 0 and 1. The model
    assumes that labeler errors are independent, abstentions are uninformative, and the class prior
    is uniform.
    """
    votes = np.indices(counts.shape[1:]).reshape(counts.ndim - 1, -1) - 1
    span_counts = counts.reshape(len(counts), -1)
    accuracies = np.full((len(counts), len(votes)), _PRIOR_ACCURACY)
    for _ in range(_EM_STEPS):
        log_odds = np.log(accuracies / (1 - accuracies)) @ votes
        expected_pii = span_counts * _sigmoid(log_odds)
        correct_votes = (
            expected_pii @ (votes > 0).T + (span_counts - expected_pii) @ (votes < 0).T
        )
        total_votes = span_counts @ (votes != 0).T
        accuracies = (correct_votes + _PRIOR_ACCURACY * _PRIOR_VOTES) / (
            total_votes + _PRIOR_VOTES
        )
    return accuracies, log_odds.reshape(counts.shape)


def _train_classifier(
    vote_patterns: np.ndarray, features: np.ndarray, log_odds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Train L2-regularised logistic regression on the probabilistic labels using AdaGrad.

    Each span contributes to the loss both with and without its vote pattern, since the pattern
    alone would fully predict the label. Spans without votes carry no signal and are excluded.
    """
    has_votes = log_odds[vote_patterns] != 0
    vote_patterns = vote_patterns[has_votes]
    features = features[has_votes]
    active_features, weight_indices = np.unique(features, return_inverse=True)
    weight_indices = weight_indices.reshape(features.shape) + len(log_odds)
    targets = _sigmoid(log_odds[vote_patterns])
    initial_weights = np.concatenate([log_odds, np.zeros(len(active_features))])
    weights = initial_weights.copy()
    squared_grad_sum = np.ones(len(initial_weights))
    for _ in range(_TRAINING_STEPS):
        feature_logits = weights[weight_indices].sum(axis=1)
        error_with_votes = _sigmoid(feature_logits + weights[vote_patterns]) - targets
        errors = error_with_votes + _sigmoid(feature_logits) - targets
        gradient = _PENALTY * (weights - initial_weights)
        gradient += np.bincount(vote_patterns, error_with_votes, len(initial_weights))
        gradient += np.bincount(
            weight_indices.ravel(),
            errors.repeat(weight_indices.shape[1]),
            len(initial_weights),
        )
        squared_grad_sum += gradient**2
        weights -= _LEARNING_RATE * gradient / np.sqrt(squared_grad_sum)
    return weights[: len(log_odds)], np.bincount(
        active_features, weights[len(log_odds) :], _NUM_FEATURES
    )


def _extract_candidates(text: str) -> list[tuple]:
    spans = sorted(
        find_spans(text), key=lambda span: (span.start, _KIND_INDICES[span.kind])
    )
    return [(*span[:4], _encode_votes(span), _hash_features(span)) for span in spans]


def _encode_votes(span: Span) -> int:
    multi_index = (
        _KIND_INDICES[span.kind],
        *(vote + 1 for vote in apply_labelers(span)),
    )
    return int(np.ravel_multi_index(multi_index, _VOTE_PATTERN_SHAPE))


def _hash_features(span: Span) -> list[int]:
    return [
        zlib.crc32(f"{span.kind} {feature}".encode()) % _NUM_FEATURES
        for feature in extract_span_features(span)
    ]


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
