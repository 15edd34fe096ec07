"""Batch tokenization with a ``tokenizers`` JSON file. Matches the library's ids but encodes each distinct word once."""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, models, pre_tokenizers

from kinrec.llm.arrays import bounds_of
from kinrec.llm.tasks import binary_column, list_column, utf8_buffers

DEFAULT_FILE = "byte_bpe_50k.json"
MEMO_BYTES = 2**26
WORDS_PER_CALL = 128


def default_tokenizer(name: str = DEFAULT_FILE) -> str:
    """Return the path of a tokenizer file in ``TOKENIZER_DIR``, defaulting to the byte-level BPE."""
    if not os.environ.get("TOKENIZER_DIR"):
        raise ValueError(
            f"name a tokenizer file, or set TOKENIZER_DIR to the folder that holds {name}"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class BroadcastTokenizer:
    """Broadcasts a tokenizer file so that executors need no local copy. The payload is only vocabulary-sized."""

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        self._definition = spark.sparkContext.broadcast(
            Path(path or default_tokenizer()).read_bytes()
        )

    def encoder(self) -> Encoder:
        """Return the per-process encoder, which is reused across tasks along with its word cache."""
        return _load_encoder(self._definition.value)


@lru_cache(maxsize=1)
def _load_encoder(definition: bytes) -> Encoder:
    return Encoder(Tokenizer.from_buffer(definition))


class WordCache:
    """Caches up to ``MEMO_BYTES`` of words and their token ids. ``encode_new`` returns id lists for cache misses."""

    def __init__(
        self, encode_new: Callable[[pa.Array], pa.Array], dtype: np.dtype
    ) -> None:
        self._encode_new = encode_new
        self._words = pa.array([], pa.binary())
        self._word_ids = pa.array([], pa.list_(pa.from_numpy_dtype(dtype)))

    def encode(
        self, data: np.ndarray, bounds: np.ndarray, cuts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and token bounds for the texts delimited by ``bounds``. ``cuts`` marks word boundaries."""
        cuts[bounds] = True
        word_bounds = np.flatnonzero(cuts)
        words = pc.dictionary_encode(binary_column(data, word_bounds))
        cache_indices = self._remember(words.dictionary)
        id_lists = self._word_ids.take(cache_indices).take(words.indices)
        return id_lists.flatten().to_numpy(), id_lists.offsets.to_numpy()[
            np.searchsorted(word_bounds, bounds)
        ].astype(np.int64)

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Return the cache indices of the distinct ``words``, encoding and inserting any that are missing."""
        while self._words.nbytes + self._word_ids.nbytes > MEMO_BYTES:
            half = len(self._words) // 2
            self._words, self._word_ids = self._words[:half], self._word_ids[:half]
        input_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        if len(misses):
            new_words = words.take(misses)
            new_ids = self._encode_new(new_words)
            cache_indices[misses] = len(self._words) + np.arange(len(misses))
            self._words = pa.concat_arrays([self._words, new_words])
            self._word_ids = pa.concat_arrays([self._word_ids, new_ids])
        return cache_indices


class Encoder:
    """Encodes text without added special tokens, truncation or padding.

    A byte-level BPE never merges a non-whitespace character with a following space or newline, so a text's token ids
    are the concatenation of its words' ids. Words repeat, so their ids are cached in a ``WordCache``. Other
    tokenizer types encode each text in full.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.tokenizer = tokenizer
        vocabulary = tokenizer.get_vocab()
        self.size = max(vocabulary.values()) + 1
        self.dtype = np.dtype("<u2" if self.size <= 2**16 else "<u4")
        self._by_word = _is_plain_byte_level_bpe(tokenizer)
        self._token_bytes = np.zeros(self.size, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._memo = WordCache(self._encode_new, self.dtype)

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and each text's bounds, appending ``end_id`` to each text if given."""
        ids, bounds = (
            self._encode_words(texts) if self._by_word else self._encode_whole(texts)
        )
        if end_id is None:
            return ids, bounds
        return np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))

    def require_id(self, name: str, value: int) -> None:
        """Raise ``ValueError`` unless ``value`` is a token id within the vocabulary's range."""
        if not 0 <= value < self.size:
            raise ValueError(
                f"{name} must be an id from 0 to {self.size - 1}, got {value}"
            )

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encode = self.tokenizer.encode_batch_fast
        id_lists = [
            encode([text], add_special_tokens=False)[0].ids
            for text in texts.to_numpy(zero_copy_only=False)
        ]
        return np.fromiter(chain.from_iterable(id_lists), self.dtype), bounds_of(
            list(map(len, id_lists))
        )

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, bounds = utf8_buffers(texts)
        return self._memo.encode(data, bounds, _find_safe_split_points(data))

    def _encode_new(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids, concatenating words into one call where the tokenizer will split them again."""
        data, bounds = utf8_buffers(words)
        is_batch_boundary = ~_find_safe_split_points(data)[bounds]
        is_batch_boundary[::WORDS_PER_CALL] = True
        ids, _ = self._encode_whole(
            binary_column(data, bounds[is_batch_boundary]).cast(pa.string())
        )
        return list_column(
            ids, np.searchsorted(bounds_of(self._token_bytes[ids]), bounds)
        )


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of UTF-8 byte offsets where a space or newline follows a known non-whitespace character."""
    separator_offsets = np.flatnonzero((data == 0x20) | (data == 0x0A))
    padded = np.concatenate([np.zeros(3, np.uint8), data])
    prev3 = padded[separator_offsets]
    prev2 = padded[1:][separator_offsets]
    prev1 = padded[2:][separator_offsets]
    # Every non-ASCII whitespace character has a lead byte of C2, E1, E2 or E3.
    follows_non_whitespace = (0x20 < prev1) & (prev1 < 0x7F)
    follows_non_whitespace |= (0xC3 <= prev2) & (prev2 <= 0xDF)
    follows_non_whitespace |= (prev3 == 0xE0) | (0xE4 <= prev3) & (prev3 <= 0xEF)
    split_mask = np.zeros(len(data) + 1, bool)
    split_mask[separator_offsets] = follows_non_whitespace
    return split_mask


def _is_plain_byte_level_bpe(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer is a plain byte-level BPE, where token characters map one-to-one to input bytes."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and all(
            tokenizer.token_to_id(byte) is not None for byte in pre_tokenizer.alphabet()
        )
        and all("!" <= char <= "~" for token in added_tokens for char in token.content)
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
    )
