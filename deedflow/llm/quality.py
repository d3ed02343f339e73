"""Document quality classification using regularised quadratic discriminant analysis.

Each class is modelled as a Gaussian over document-level features. Clean prose clusters tightly,
while low-quality text is spread around it in many directions, so separating them requires a
quadratic rather than a linear decision boundary. See Friedman, "Regularized Discriminant Analysis"
(1989).
"""

import dataclasses
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from deedflow.llm import arrays
from deedflow.llm.frames import sum_over_batches, text_or_empty
from deedflow.operators.joins import lookup

MAGNITUDE_FEATURES = ("words", "word_length", "line_length")
RATIO_FEATURES = (
    "capitals",
    "digits",
    "punctuation",
    "symbols",
    "short_words",
    "words_without_letters",
    "echoed_words",
    "commonest_word",
    "repeated_word_pairs",
    "repeated_lines",
)
FEATURE_NAMES = MAGNITUDE_FEATURES + RATIO_FEATURES

# (numerator, denominator) pseudocounts equivalent to ten words of typical prose. Default: (0, 10).
_SMOOTHING_PSEUDOCOUNTS = {
    "words": (0, 0),
    "word_length": (50, 10),
    "line_length": (10, 0.5),
    "capitals": (1.5, 50),
    "digits": (0, 50),
    "punctuation": (1.5, 50),
    "symbols": (0, 50),
    "short_words": (4, 10),
    "repeated_lines": (0, 1),
}

_SENTENCE_PUNCTUATION = ".,;:?'\"()-’“”«»¿¡。，、"
_SMALL, _CAPITAL, _DIGIT, _PUNCTUATION, _SYMBOL, _SPACE = _KINDS = range(6)
_BATCH_BYTES = 2**20
# Keeps the covariance matrix invertible when a class has fewer documents than features.
_MIN_VARIANCE = 1e-3


def extract_features(text: Column | str) -> Column:
    """Return the feature vector in :data:`FEATURE_NAMES` order, or all zeros if there are no words.

    Magnitudes are log-transformed and ratios use the arcsine square root transform, which brings
    both closer to a normal distribution. Ratios are smoothed with pseudocounts equivalent to ten
    words of typical prose, so sampling noise does not turn very short texts into outliers.
    """

    @arrow_udf("array<double>")
    def text_statistics(texts: pa.Array) -> pa.Array:
        features = _compute_features_in_chunks(texts)
        return arrays.to_list_array(
            features.ravel(), np.arange(len(features) + 1) * len(FEATURE_NAMES)
        )

    return text_statistics(text_or_empty(text))


@dataclasses.dataclass(frozen=True)
class Gaussian:
    """Parameters of one class: mean, lower Cholesky factor of the covariance, and log prior."""

    mean: np.ndarray
    cholesky: np.ndarray
    log_prior: float

    def log_joint(self, features: np.ndarray) -> np.ndarray:
        """Return the log prior plus log density per row, up to a constant shared by all classes."""
        whitened = np.linalg.solve(self.cholesky, (features - self.mean).T)
        mahalanobis = (whitened**2).sum(axis=0)
        return self.log_prior - np.log(np.diag(self.cholesky)).sum() - mahalanobis / 2


@dataclasses.dataclass(frozen=True)
class QualityModel:
    """Binary classifier. Covariances are factored once by :func:`fit` and reused across batches."""

    poor: Gaussian
    good: Gaussian

    def score(self, features: Column | str) -> Column:
        """Return the probability of label 1 from :func:`extract_features` output. Never null."""

        @arrow_udf("double")
        def quality_score(feature_vectors: pa.Array) -> pa.Array:
            return self._posterior(
                arrays.to_padded_matrix(feature_vectors, len(FEATURE_NAMES))
            )

        return quality_score(features)

    def score_text(self, text: Column | str) -> Column:
        """Combine :func:`extract_features` and :meth:`score` in one UDF to save a Python worker."""

        @arrow_udf("double")
        def text_quality(texts: pa.Array) -> pa.Array:
            return self._posterior(_compute_features_in_chunks(texts))

        return text_quality(text_or_empty(text))

    def _posterior(self, features: np.ndarray) -> pa.Array:
        log_odds = self.good.log_joint(features) - self.poor.log_joint(features)
        return pa.array(np.exp(-np.logaddexp(0, -log_odds)))


def measure(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the ``statistics`` feature vector for each row."""
    return docs.select("doc_id", extract_features("text").alias("statistics"))


def fit(
    features_df: DataFrame,
    labels: DataFrame,
    pooling: float = 0.5,
    shrinkage: float = 0.05,
) -> QualityModel:
    """Fit the model on all rows from :func:`measure` whose ``doc_id`` has a ``label`` of 0 or 1.

    Each class covariance is blended with the pooled covariance by ``pooling``, then shrunk toward a
    spherical target by ``shrinkage``. Only sufficient statistics are collected to the driver, so no
    sampling is needed.

    Null ids and other label values are ignored, and labels are deduplicated. If either class has
    no examples, every text is scored with the add-one smoothed proportion of label 1.
    """
    valid_labels = labels.filter(col("label").isin(0, 1) & col("doc_id").isNotNull())
    valid_labels = valid_labels.select("doc_id", col("label").cast("int")).distinct()
    n_features = len(FEATURE_NAMES)
    training_df = lookup(
        features_df.select("doc_id", "statistics"), valid_labels, ["doc_id"], "inner"
    )
    moments = sum_over_batches(
        training_df, _class_moments, (2, n_features + 1, n_features + 1)
    )
    counts = moments[:, 0, 0]
    log_priors = np.log((counts + 1) / (counts.sum() + 2))
    if not counts.all():
        return QualityModel(
            *(Gaussian(np.zeros(n_features), np.eye(n_features), p) for p in log_priors)
        )

    means, covariances = zip(*map(_mean_and_covariance, moments), strict=True)
    pooled_cov = np.average(covariances, axis=0, weights=counts)
    # Scale the spherical shrinkage target by each feature's variance across both classes.
    variances = np.maximum(
        np.diag(_mean_and_covariance(moments.sum(axis=0))[1]), _MIN_VARIANCE
    )
    gaussians = []
    for mean, covariance, log_prior in zip(means, covariances, log_priors, strict=True):
        blended_cov = (1 - pooling) * covariance + pooling * pooled_cov
        shrinkage_term = np.diag(variances) * (
            shrinkage * np.mean(np.diag(blended_cov) / variances) + _MIN_VARIANCE
        )
        cholesky = np.linalg.cholesky((1 - shrinkage) * blended_cov + shrinkage_term)
        gaussians.append(Gaussian(mean, cholesky, log_prior))
    return QualityModel(*gaussians)


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep rows that score at least ``threshold``. Preserves all columns and does not shuffle.

    The score depends only on the full text, so duplicate rows get the same result. Null text is
    scored as empty text.
    """
    return docs.filter(model.score_text("text") >= threshold)


def _class_moments(batch: pa.RecordBatch) -> np.ndarray:
    """Compute the Gram matrix of each class's features, with a column of ones prepended."""
    design_matrix = np.insert(
        arrays.to_padded_matrix(batch["statistics"], len(FEATURE_NAMES)), 0, 1, axis=1
    )
    labels = batch["label"].to_numpy()
    return np.stack(
        [
            rows.T @ rows
            for rows in (design_matrix[labels == 0], design_matrix[labels == 1])
        ]
    )


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mean = moments[0, 1:] / moments[0, 0]
    return mean, moments[1:, 1:] / moments[0, 0] - np.outer(mean, mean)


def _compute_features_in_chunks(texts: pa.Array) -> np.ndarray:
    return np.vstack(
        [
            _compute_features(texts[chunk])
            for chunk in arrays.chunk_texts(texts, _BATCH_BYTES)
        ]
    )


def _compute_features(texts: pa.Array) -> np.ndarray:
    ratios = {}
    for name, (numerator, denominator) in _compute_feature_fractions(texts).items():
        prior_numerator, prior_denominator = _SMOOTHING_PSEUDOCOUNTS.get(name, (0, 10))
        ratios[name] = (numerator + prior_numerator) / (denominator + prior_denominator)
    magnitude_features = [np.log1p(ratios[name]) for name in MAGNITUDE_FEATURES]
    ratio_features = [np.arcsin(np.sqrt(ratios[name])) for name in RATIO_FEATURES]
    return (
        np.column_stack(magnitude_features + ratio_features)
        * (ratios["words"] > 0)[:, None]
    )


def _compute_feature_fractions(texts: pa.Array) -> dict[str, tuple]:
    """Return the per-text numerator and denominator of each feature."""
    char_counts = _count_characters(texts)
    n_non_whitespace = char_counts[:_SPACE].sum(axis=0)
    words = arrays.split_words(texts)
    lines = arrays.split_words(texts, b"\n\r")
    n_words = np.diff(words.offsets)
    n_lines = np.diff(lines.offsets)
    word_text_idx = arrays.offsets_to_parent_indices(words.offsets)

    def count_per_text(text_idx: np.ndarray) -> np.ndarray:
        return np.bincount(text_idx, minlength=len(texts))

    def count_matching_words(vocab_mask: pa.Array) -> np.ndarray:
        return count_per_text(
            word_text_idx[vocab_mask.to_numpy(zero_copy_only=False)[words.codes]]
        )

    is_same_text = word_text_idx[1:] == word_text_idx[:-1]
    left_codes = words.codes[:-1][is_same_text]
    right_codes = words.codes[1:][is_same_text]
    bigram_text_idx = word_text_idx[1:][is_same_text]
    bigram_codes = (
        pa.array(left_codes.astype(np.int64) << 32 | right_codes)
        .dictionary_encode()
        .indices.to_numpy()
    )
    n_distinct_bigrams = count_per_text(_count_pairs(bigram_text_idx, bigram_codes)[0])
    n_distinct_lines = count_per_text(
        _count_pairs(arrays.offsets_to_parent_indices(lines.offsets), lines.codes)[0]
    )
    max_word_freq = np.ones(len(texts), np.int64)
    np.maximum.at(max_word_freq, *_count_pairs(word_text_idx, words.codes))
    n_words_with_letters = count_matching_words(
        pc.match_substring_regex(words.vocabulary, r"\pL")
    )

    return {
        "words": (n_words, 1),
        "word_length": (n_non_whitespace, n_words),
        "line_length": (n_words, n_lines),
        "capitals": (
            char_counts[_CAPITAL],
            char_counts[_CAPITAL] + char_counts[_SMALL],
        ),
        "digits": (char_counts[_DIGIT], n_non_whitespace),
        "punctuation": (char_counts[_PUNCTUATION], n_non_whitespace),
        "symbols": (char_counts[_SYMBOL], n_non_whitespace),
        "short_words": (
            count_matching_words(pc.less_equal(pc.utf8_length(words.vocabulary), 3)),
            n_words,
        ),
        "words_without_letters": (n_words - n_words_with_letters, n_words),
        "echoed_words": (
            count_per_text(bigram_text_idx[left_codes == right_codes]),
            n_words,
        ),
        "commonest_word": (max_word_freq - 1, n_words),
        "repeated_word_pairs": (
            count_per_text(bigram_text_idx) - n_distinct_bigrams,
            n_words,
        ),
        "repeated_lines": (n_lines - n_distinct_lines, n_lines),
    }


def _count_pairs(
    text_idx: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and count of each distinct (text index, code) pair."""
    keys, counts = np.unique(text_idx << 32 | codes, return_counts=True)
    return keys >> 32, counts


def _count_characters(texts: pa.Array) -> np.ndarray:
    """Return character counts with one row per character class and one column per text."""
    text = arrays.to_byte_buffers(texts)[0].tobytes().decode()
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    unique_code_points = np.flatnonzero(np.bincount(code_points))
    class_lookup = np.zeros(unique_code_points.max(initial=0) + 1, np.uint8)
    class_lookup[unique_code_points] = [
        _classify_character(chr(code_point)) for code_point in unique_code_points
    ]
    bin_offsets = np.repeat(
        np.arange(len(texts)) * len(_KINDS), pc.utf8_length(texts).to_numpy()
    )
    counts = np.bincount(
        bin_offsets + class_lookup[code_points], minlength=len(texts) * len(_KINDS)
    )
    return counts.reshape(-1, len(_KINDS)).T


def _classify_character(character: str) -> int:
    if character.isspace():
        return _SPACE
    if character in _SENTENCE_PUNCTUATION:
        return _PUNCTUATION
    if character.isupper():
        return _CAPITAL
    return {"L": _SMALL, "M": _SMALL, "N": _DIGIT}.get(
        unicodedata.category(character)[0], _SYMBOL
    )
