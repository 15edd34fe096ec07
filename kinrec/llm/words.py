"""64-bit hashing of words and word n-grams. Words are delimited by ASCII whitespace."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from kinrec.llm.arrays import GOLDEN, doubling_steps, mix


class Words:
    """The flattened, dictionary-encoded words of a text batch. Text ``n`` spans ``codes[bounds[n]:bounds[n + 1]]``.

    Each code is an index into ``vocabulary``, so each distinct word is processed only once.
    """

    def __init__(self, texts: pa.Array) -> None:
        trimmed = pc.ascii_trim_whitespace(texts)
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        self.values = word_lists.flatten().cast(pa.binary())
        self.bounds = word_lists.offsets.to_numpy().astype(np.int64)
        encoded = pc.dictionary_encode(self.values)
        self.codes = encoded.indices.to_numpy()
        self.vocabulary = encoded.dictionary
        distinct_words = self.vocabulary.to_numpy(zero_copy_only=False)
        self.vocabulary_hashes = np.fromiter(
            map(xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
        )

    def hashes(self) -> np.ndarray:
        """Return the hash of each word, in text order."""
        return self.vocabulary_hashes[self.codes]


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Combine word hashes into one hash for each window of ``ngram_size`` consecutive words."""
    for step in doubling_steps(ngram_size):
        hashes = mix(hashes[:-step] * (GOLDEN + np.uint64(2 * step)) + hashes[step:])
    return hashes
