"""A common interface to byte-level and SentencePiece tokenizers for encoding text and mapping token ids to bytes.

SentencePiece prepends a space to every text, so both adapters expect input that starts with that space.
"""

from __future__ import annotations

from itertools import chain
from pathlib import Path
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, pre_tokenizers

from kinrec.llm.arrays import bounds_of
from kinrec.llm.tasks import list_column, utf8_buffers
from kinrec.llm.tokenizer import Encoder, WordCache

SPACE, SPACE_MARK = 0x20, "▁"
# Bytes that a byte-level vocabulary maps to their own code point. The rest map, in order, to code points from 256 up.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in PRINTABLE_BYTES]
BYTE_CHARACTERS = [
    chr(byte if byte in PRINTABLE_BYTES else 256 + NON_PRINTABLE_BYTES.index(byte))
    for byte in range(256)
]


class TokenizerAdapter(Protocol):
    """Interface for a tokenizer that treats special token strings as ordinary text."""

    token_bytes: pa.Array

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and each text's bounds in it.

        Each text must be a space followed by at least one more byte.
        """


def get_adapter_class(path: str) -> type[TokenizerAdapter]:
    """Return the adapter class that loads the contents of a ``tokenizers`` JSON file or a SentencePiece model."""
    adapters = {".json": ByteLevelAdapter, ".model": SentencePieceAdapter}
    if Path(path).suffix not in adapters:
        raise ValueError(
            f"a tokenizer file must end in {' or '.join(adapters)}, got {path}"
        )
    return adapters[Path(path).suffix]


class ByteLevelAdapter:
    """Adapter for a ``tokenizers`` vocabulary in which each character of a token represents one byte."""

    def __init__(self, model_bytes: bytes) -> None:
        tokenizer = Tokenizer.from_buffer(model_bytes)
        tokenizer.encode_special_tokens = True
        if any(
            tokenizer.token_to_id(char) is None
            for char in pre_tokenizers.ByteLevel.alphabet()
        ):
            raise ValueError("the tokenizer is not byte-level")
        encoder = Encoder(tokenizer)
        char_to_byte = {ord(char): byte for byte, char in enumerate(BYTE_CHARACTERS)}
        tokens = (
            tokenizer.id_to_token(token_id) or "" for token_id in range(encoder.size)
        )
        self.token_bytes = pa.array(
            [
                token.translate(char_to_byte).encode("latin-1", "replace")
                for token in tokens
            ]
        )
        self.encode = encoder.encode


class SentencePieceAdapter:
    """Adapter for a SentencePiece model.

    If the model is BPE (its scores are integer ranks) and its pieces contain only leading spaces, no merge crosses
    the start of a word, so each distinct word is encoded once and cached. Other models encode whole texts.
    """

    def __init__(self, model_bytes: bytes) -> None:
        self._model = model = SentencePieceProcessor(model_proto=model_bytes)
        token_ids = list(range(model.get_piece_size()))
        pieces = [
            piece.replace(SPACE_MARK, " ") for piece in model.id_to_piece(token_ids)
        ]
        vocab = zip(pieces, model.is_byte(token_ids))
        self.token_bytes = pa.array(
            [
                bytes.fromhex(piece[3:5]) if is_byte else piece.encode()
                for piece, is_byte in vocab
            ]
        )
        is_bpe = all(score.is_integer() for score in model.get_score(token_ids))
        self._by_word = is_bpe and not any(" " in piece.lstrip(" ") for piece in pieces)
        self._own_spaces = int(model.normalize("a").startswith(SPACE_MARK))
        self._memo = WordCache(self._encode_each, np.dtype(np.uint32))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not self._by_word:
            id_lists = self._encode_each(texts.cast(pa.binary()))
            return id_lists.flatten().to_numpy(), id_lists.offsets.to_numpy().astype(
                np.int64
            )
        data, bounds = utf8_buffers(texts)
        split_mask = np.zeros(len(data) + 1, bool)
        split_mask[1:-1] = (
            (data[1:] == SPACE)
            & (data[:-1] != SPACE)
            & (data[:-1] != SPACE_MARK.encode()[-1])
        )
        # Keep a trailing space with its word: alone it would reach the model as empty text and produce no tokens.
        split_mask[bounds[1:] - 1] = False
        return self._memo.encode(data, bounds, split_mask)

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        stripped_texts = pc.binary_replace_slice(
            texts, 0, self._own_spaces, ""
        ).to_numpy(zero_copy_only=False)
        id_lists = self._model.encode(stripped_texts.tolist(), num_threads=1)
        return list_column(
            np.fromiter(chain.from_iterable(id_lists), np.uint32),
            bounds_of(list(map(len, id_lists))),
        )
