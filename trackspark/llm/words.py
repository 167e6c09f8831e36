"""Tokenize a batch of texts into dictionary-encoded words."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from trackspark.llm.batches import binary_array, flatten_bytes, lengths_to_offsets


@dataclass(frozen=True)
class TokenizedTexts:
    """The tokens of a batch of texts, in their original order.

    Attributes:
        spellings: The vocabulary of distinct words, as bytes.
        numbers: Each token's index into ``spellings``.
        starts: Each token's byte offset in the concatenated texts.
        edges: The index of each text's first token, followed by the total token count.
    """

    spellings: pa.Array
    numbers: np.ndarray
    starts: np.ndarray
    edges: np.ndarray


def is_any_of(data: np.ndarray, characters: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(characters))[data]


def split_words(texts: pa.Array, separators: bytes) -> TokenizedTexts:
    """Split texts into non-empty words on the ASCII ``separators``. A null text produces no words."""
    data, offsets = flatten_bytes(texts)
    in_word = ~is_any_of(data, separators)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:])
    words = binary_array(
        data[in_word], lengths_to_offsets(ends + 1 - starts)
    ).dictionary_encode()
    return TokenizedTexts(
        words.dictionary,
        words.indices.to_numpy(),
        starts,
        np.searchsorted(starts, offsets),
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string, deterministic across tasks."""
    byte_strings = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )
