"""Word-based language identification with character n-gram backoff.

A word in any language's vocabulary is scored by its log frequency in each language. An
out-of-vocabulary word is scored by the mean over its known n-grams, at the highest order with a
match. See Jauhiainen et al., "HeLI, a Word-Based Backoff Method for Language Identification"
(2016).

A word is a lowercased sequence of letters and combining marks.
"""

import dataclasses
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, desc, length, log

from deedflow.llm import arrays
from deedflow.llm.frames import text_or_empty
from deedflow.operators.joins import lookup
from deedflow.sources.folders import scratch

UNDETERMINED = "und"

# Features of order n are n-grams. Order 0 is reserved for whole words.
_WORD_ORDER = 0
_COUNTS_SCHEMA = "lang string, order int, feature string, count long"
_BATCH_BYTES = 2**23
MAX_KNOWN_WORD_LENGTH = 64


@dataclasses.dataclass(frozen=True)
class FeatureFrequencies:
    """The vocabulary and per-language scores for one feature order.

    ``gains`` holds, for each language, the indices of its features and the amounts by which their
    log frequencies exceed that of an unseen feature.
    """

    features: pa.Array
    gains: list[tuple[np.ndarray, np.ndarray]]

    def find(self, features: pa.Array) -> np.ndarray:
        """Return the vocabulary index of each feature, or -1 if it is not found."""
        return pc.index_in(features, self.features).fill_null(-1).to_numpy()

    def gain(self, lang_index: int, feature_indices: np.ndarray) -> np.ndarray:
        """Return each given feature's contribution to the score of a language."""
        known_indices, gains = self.gains[lang_index]
        return np.bincount(known_indices, gains, len(self.features))[feature_indices]


@dataclasses.dataclass(frozen=True)
class LanguageModel:
    """Sorted language labels and per-order feature frequencies, stored in backoff order."""

    languages: list[str]
    orders: dict[int, FeatureFrequencies]

    def predict(self, text: Column | str) -> Column:
        """Return a struct with the most likely ``lang`` of the full text and a 0-1 ``score``.

        The score is the softmax of the mean per-word log likelihood across languages. Ties go to
        the first label in sort order. Returns ``und`` with a score of 0 if the text is null or has
        no letters, or if the model has no languages.
        """

        @arrow_udf("lang string, score double")
        def identify_language(texts: pa.Array) -> pa.Array:
            chunks = arrays.chunk_texts(texts, _BATCH_BYTES)
            return pa.concat_arrays([self._identify(texts[chunk]) for chunk in chunks])

        return identify_language(text_or_empty(text))

    def _identify(self, texts: pa.Array) -> pa.Array:
        words = _tokenize(texts)
        text_indices = arrays.offsets_to_parent_indices(words.offsets)
        n_words = np.diff(words.offsets)
        matches_by_order = list(self._back_off(words.vocabulary))
        totals = np.zeros((max(len(self.languages), 1), len(texts)))
        for lang_index in range(len(self.languages)):
            word_scores = np.zeros(len(words.vocabulary))
            for frequencies, word_indices, feature_indices, weights in matches_by_order:
                gains = frequencies.gain(lang_index, feature_indices)
                word_scores += np.bincount(
                    word_indices, gains * weights, len(word_scores)
                )
            totals[lang_index] = np.bincount(
                text_indices, word_scores[words.codes], len(texts)
            )

        means = totals / np.maximum(n_words, 1)
        has_prediction = (n_words > 0) & bool(self.languages)
        labels = pa.array([UNDETERMINED, *self.languages]).take(
            (means.argmax(axis=0) + 1) * has_prediction
        )
        scores = has_prediction / np.exp(means - means.max(axis=0)).sum(axis=0)
        return pa.StructArray.from_arrays([labels, pa.array(scores)], ["lang", "score"])

    def _back_off(self, vocabulary: pa.Array) -> Iterator[tuple]:
        """Yield (frequencies, word indices, feature indices, weights) for each order's matches."""
        unscored = np.arange(len(vocabulary))
        for order, frequencies in self.orders.items():
            features, word_indices = _extract_features(vocabulary.take(unscored), order)
            feature_indices = frequencies.find(features)
            word_indices = word_indices[feature_indices >= 0]
            feature_indices = feature_indices[feature_indices >= 0]
            n_known = np.bincount(word_indices, minlength=len(unscored))
            yield frequencies, unscored[word_indices], feature_indices, 1 / n_known[
                word_indices
            ]
            unscored = unscored[n_known == 0]


def fit(
    docs: DataFrame, max_order: int = 4, max_features: int = 200_000
) -> LanguageModel:
    """Fit a model on the words and n-grams in the full ``text`` of rows with a non-null ``lang``.

    Model size is bounded so that it can be sent to every task: at most ``max_features`` features
    are kept for words and for each n-gram order up to ``max_order``. Each language gets an equal
    quota for its most frequent features, and features with tied counts are kept or dropped
    together. Words longer than :data:`MAX_KNOWN_WORD_LENGTH` are represented only by their n-grams.
    Frequencies are relative to the totals before pruning, including duplicate rows. Other columns
    are ignored, and empty input produces a model with no languages.
    """
    labelled = docs.filter(col("lang").isNotNull()).select(
        text_or_empty("lang").alias("lang"), text_or_empty("text").alias("text")
    )
    orders = range(max_order, 0, -1)
    with scratch(docs.sparkSession) as materialize:
        word_counts = materialize(
            _sum_feature_counts(labelled.mapInArrow(_count_words, _COUNTS_SCHEMA))
        )
        ngram_counts = materialize(
            _sum_feature_counts(
                word_counts.mapInArrow(
                    lambda batches: _count_ngrams(batches, orders), _COUNTS_SCHEMA
                )
            )
        )
        top_features = _select_top_features(
            word_counts.union(ngram_counts), max_features
        ).toArrow()

    languages = sorted(pc.unique(top_features["lang"]).to_pylist())
    by_order = {
        order: top_features.filter(pc.equal(top_features["order"], order))
        for order in (_WORD_ORDER, *orders)
    }
    return LanguageModel(
        languages,
        {
            order: _build_frequencies(rows, languages)
            for order, rows in by_order.items()
        },
    )


def _sum_feature_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("lang", "order", "feature").agg(F.sum("count").alias("count"))


def _select_top_features(counts: DataFrame, max_features: int) -> DataFrame:
    """Return the most frequent features per language and order, with their ``log_frequency``.

    Cutoffs are computed from a histogram of the counts. There are few distinct counts, so this
    avoids sorting a language's entire vocabulary in a single task.
    """
    n_languages = counts.select("lang").distinct().count()
    window = Window.partitionBy("lang", "order")
    cutoffs = (
        counts.groupBy("lang", "order", "count")
        .agg(count("*").alias("features"))
        .withColumn("total", F.sum(col("count") * col("features")).over(window))
        .withColumn("rank", F.sum("features").over(window.orderBy(desc("count"))))
        .filter(col("rank") * n_languages <= max_features)
        .groupBy("lang", "order", "total")
        .agg(F.min("count").alias("least"))
    )
    log_frequency = log(col("count") / col("total")).alias("log_frequency")
    return (
        lookup(counts, cutoffs, ["lang", "order"], "inner")
        .filter(
            (col("count") >= col("least"))
            & (length("feature") <= MAX_KNOWN_WORD_LENGTH)
        )
        .select("lang", "order", "feature", log_frequency)
    )


def _build_frequencies(rows: pa.Table, languages: list[str]) -> FeatureFrequencies:
    features = rows["feature"].combine_chunks().cast(pa.string()).dictionary_encode()
    log_frequencies = rows["log_frequency"].to_numpy()
    # Smoothing: in every language, an unseen feature gets half the lowest frequency overall.
    gains = log_frequencies - log_frequencies.min(initial=0) + np.log(2)
    lang_indices = pc.index_in(
        rows["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    feature_indices = features.indices.to_numpy()
    lang_masks = [lang_indices == lang_index for lang_index in range(len(languages))]
    return FeatureFrequencies(
        features.dictionary,
        [(feature_indices[mask], gains[mask]) for mask in lang_masks],
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for lang, batch in _split_by_language(batches):
        for chunk in arrays.chunk_texts(batch["text"], _BATCH_BYTES):
            words = _tokenize(batch["text"][chunk])
            yield _build_counts_batch(
                lang, _WORD_ORDER, words.vocabulary, np.bincount(words.codes)
            )


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], orders: range
) -> Iterator[pa.RecordBatch]:
    for lang, batch in _split_by_language(batches):
        for order in orders:
            ngrams, word_indices = _extract_features(batch["feature"], order)
            ngrams = ngrams.dictionary_encode()
            counts = np.bincount(
                ngrams.indices.to_numpy(), batch["count"].to_numpy()[word_indices]
            )
            yield _build_counts_batch(lang, order, ngrams.dictionary, counts)


def _split_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        for lang in pc.unique(batch["lang"]).to_pylist():
            yield lang, batch.filter(pc.equal(batch["lang"], lang))


def _build_counts_batch(
    lang: str, order: int, features: pa.Array, counts: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "lang": pa.repeat(lang, len(features)),
            "order": np.full(len(features), order, np.int32),
            "feature": features,
            "count": counts.astype(np.int64),
        }
    )


def _tokenize(texts: pa.Array) -> arrays.TokenizedTexts:
    """Tokenize texts, splitting on whitespace first so Unicode rules run once per unique token."""
    tokens = arrays.split_words(texts)
    subtokens = pc.split_pattern_regex(pc.utf8_lower(tokens.vocabulary), r"[^\pL\pM]+")
    is_word = pc.match_substring_regex(subtokens.flatten(), r"\pL")
    words = subtokens.flatten().filter(is_word).dictionary_encode()
    token_indices = pc.list_parent_indices(subtokens).filter(is_word).to_numpy()
    words_per_token = np.bincount(token_indices, minlength=len(subtokens))
    counts = words_per_token[tokens.codes]
    word_indices = arrays.concat_ranges(
        arrays.lengths_to_offsets(words_per_token)[tokens.codes], counts
    )
    offsets = arrays.lengths_to_offsets(counts)[tokens.offsets]
    return arrays.TokenizedTexts(
        words.dictionary, words.indices.to_numpy()[word_indices], offsets
    )


def _extract_features(words: pa.Array, order: int) -> tuple[pa.Array, np.ndarray]:
    """Return all features of the given order and the index of each feature's source word.

    For orders above 1, words are padded with a space on each side to mark their boundaries.
    """
    if order == _WORD_ORDER or not len(words):
        return words, np.arange(len(words))
    if order > 1:
        words = pc.binary_join_element_wise(" ", words.cast(pa.string()), " ", "")
    data, _ = arrays.to_byte_buffers(words)
    char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    char_to_word = np.repeat(np.arange(len(words)), pc.utf8_length(words).to_numpy())
    ngrams, word_indices = [], []
    # N-grams taken at a stride of n are contiguous and do not overlap, allowing zero-copy slicing.
    for shift in range(min(order, len(char_offsets))):
        candidates = arrays.from_byte_buffers(data, char_offsets[shift::order])
        starts = shift + order * np.arange(len(candidates))
        within_word = char_to_word[starts] == char_to_word[starts + order - 1]
        ngrams.append(candidates.filter(within_word))
        word_indices.append(char_to_word[starts[within_word]])
    return pa.concat_arrays(ngrams), np.concatenate(word_indices)
