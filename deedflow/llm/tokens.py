"""Batch text encoding with the ``tokenizers`` library."""

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from deedflow.llm import arrays

_BYTES_PER_CALL = 2**17
_BATCH_WORDS = 2**18
_MAX_CACHE_BYTES = 2**25

# Tokenizer steps that process each whitespace-separated word independently.
_WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORDWISE_PRE_TOKENIZERS = (
    {"type": "Whitespace"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)
# The steps above split a plain word from this punctuation and do not normalize either any further.
_PLAIN_WORD, _PUNCTUATION = "^[A-Za-zÀ-ÖØ-öø-ÿ]+$", '!"#$%&()*+,-./:;=?@|'


class Encoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, untruncated.

    If the tokenizer starts by splitting on whitespace and discarding it, a word's token ids do not
    depend on its context. Each distinct word is then encoded once and stored in a size-limited
    cache, which is several times faster.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._wordwise = _is_wordwise(json.loads(definition))
        normalizer = self._tokenizer.normalizer
        self._folds_case = (
            normalizer is not None and normalizer.normalize_str("A") == "a"
        )
        self._known_words = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the token ids of each text, in input order."""
        if not self._wordwise:
            for ids in self._encode_each(texts):
                yield from (row.values.to_numpy() for row in ids)
            return
        words = arrays.split_words(texts)
        ids_by_code = self._ids_of(words.vocabulary)
        for chunk in arrays.chunk_by_weight(np.diff(words.offsets), _BATCH_WORDS):
            word_offsets = words.offsets[chunk.start : chunk.stop + 1]
            ids = ids_by_code.take(words.codes[word_offsets[0] : word_offsets[-1]])
            split_offsets = ids.offsets.to_numpy()[word_offsets[1:-1] - word_offsets[0]]
            yield from np.split(ids.values.to_numpy(), split_offsets)

    def _ids_of(self, vocabulary: pa.Array) -> pa.Array:
        """Encode each word by concatenating the token ids of its stem and trailing punctuation."""
        data, offsets = arrays.to_byte_buffers(vocabulary)
        stems = pc.ascii_rtrim(vocabulary, _PUNCTUATION)
        is_plain = pc.match_substring_regex(stems, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        split_offsets = np.repeat(offsets, 2)[1:]
        split_offsets[1::2][is_plain] = (
            offsets[:-1] + pc.binary_length(stems).to_numpy()
        )[is_plain]
        segments = arrays.from_byte_buffers(data, split_offsets)
        if self._folds_case:
            segments = pc.if_else(
                is_plain.repeat(2), pc.ascii_lower(segments), segments
            )
        segments = segments.dictionary_encode()
        ids = self._recall(segments.dictionary).take(segments.indices)
        return arrays.to_list_array(ids.values, ids.offsets.to_numpy()[::2])

    def _recall(self, vocabulary: pa.Array) -> pa.Array:
        vocab_indices = (
            pc.index_in(self._known_words, vocabulary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[vocab_indices[vocab_indices >= 0]] = np.flatnonzero(
            vocab_indices >= 0
        )
        is_new = cache_indices < 0
        cache_indices[is_new] = len(self._known_words) + np.arange(is_new.sum())
        new_words = vocabulary.filter(is_new)
        ids = pa.concat_arrays([self._known_ids, *self._encode_each(new_words)])
        # Frequent words appear early, so a full cache keeps a good hit rate without eviction.
        if ids.nbytes + self._known_words.nbytes + new_words.nbytes <= _MAX_CACHE_BYTES:
            self._known_words = pa.concat_arrays([self._known_words, new_words])
            self._known_ids = ids
        return ids.take(cache_indices)

    def _encode_each(self, texts: pa.Array) -> Iterator[pa.Array]:
        for chunk in arrays.chunk_texts(texts, _BYTES_PER_CALL):
            encodings = self._tokenizer.encode_batch_fast(
                texts[chunk].to_pylist(), add_special_tokens=False
            )
            yield pa.array(
                [encoding.ids for encoding in encodings], self._known_ids.type
            )


def _is_wordwise(definition: dict) -> bool:
    def get_steps(stage_key: str, sequence_key: str) -> list[dict]:
        stage = definition.get(stage_key)
        return stage.get(sequence_key, [stage]) if stage else []

    splitter, *remaining_steps = get_steps("pre_tokenizer", "pretokenizers") or [None]
    added_tokens = [token["content"] for token in definition.get("added_tokens", ())]
    return (
        all(
            step in _WORDWISE_NORMALIZERS
            for step in get_steps("normalizer", "normalizers")
        )
        and splitter in _WORDWISE_PRE_TOKENIZERS
        and all(step["type"] == "ByteLevel" for step in remaining_steps)
        and all(re.fullmatch(r"[<\[]\S*", token) for token in added_tokens)
        and not definition["model"].get("dropout")
    )
