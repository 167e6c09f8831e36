"""Vectorized byte-level BPE encoding and decoding for Arrow arrays."""

from __future__ import annotations

import json
import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from trackspark.llm.batches import (
    binary_array,
    flatten_bytes,
    flatten_lists,
    list_array,
    lengths_to_offsets,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_CACHE_BYTES = 32 << 20
_WORDS_PER_CALL = 256
_IS_WHITESPACE = np.isin(np.arange(256), list(b" \t\n\r"))
# Bytes that are never the first byte of a UTF-8 whitespace character.
_STARTS_WORD = ~np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition that is read once and broadcast, so executors don't need access to the file."""

    size: int
    special_tokens: dict[str, int]
    _shared: Broadcast

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> Vocabulary:
        """Load and broadcast a ``tokenizers`` JSON file. Defaults to ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``."""
        tokenizer_path = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        )
        definition = tokenizer_path.read_text(encoding="utf-8")
        config = json.loads(definition)
        if not _is_plain_byte_level(config):
            raise ValueError(
                f"{tokenizer_path} is not a byte-level BPE tokenizer that keeps texts as they are"
            )
        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        size = max([*config["model"]["vocab"].values(), *special_tokens.values()]) + 1
        return cls(
            size,
            special_tokens,
            spark.sparkContext.broadcast({"definition": definition}),
        )

    def codec(self) -> Codec:
        """Return this process's codec, cached on the broadcast value so that later tasks on the worker reuse it."""
        state = self._shared.value
        if "codec" not in state:
            state["codec"] = Codec(state["definition"])
        return state["codec"]


def _is_plain_byte_level(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    return (
        definition["normalizer"] is None
        and (pre_tokenizer.get("type"), model["type"]) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not (
            pre_tokenizer["add_prefix_space"]
            or model.get("dropout")
            or model.get("ignore_merges")
        )
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or any(map(str.isspace, token["content"]))
            for token in definition["added_tokens"]
        )
    )


class Codec:
    """An encoder and decoder that matches the ``tokenizers`` library but caches the token ids of each distinct word.

    The byte-level pre-tokenizer always splits at the last whitespace character before a word, regardless of context.
    Texts can therefore be split at those boundaries and the parts encoded independently.
    """

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        special_tokens = {
            token_id: token.content
            for token_id, token in self._tokenizer.get_added_tokens_decoder().items()
        }
        self._spellings = _token_bytes(self._tokenizer.get_vocab(), special_tokens)
        self.token_lengths = pc.binary_length(self._spellings).to_numpy()
        # Number of bytes on either side of a position that can affect whether the pre-tokenizer splits there.
        self.context_bytes = 4 * (max(map(len, special_tokens.values()), default=0) + 4)
        # The pre-tokenizer treats a special token as end of text, so a byte that may start one is not a word start.
        self._starts_word = _STARTS_WORD.copy()
        self._starts_word[[token.encode()[0] for token in special_tokens.values()]] = (
            False
        )
        self._forget()

    def _forget(self) -> None:
        self._words, self._word_ids = pa.array([], pa.binary()), pa.array(
            [], pa.list_(pa.int32())
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids for all texts, and each text's offset into it."""
        data, offsets = flatten_bytes(decode_utf8_lossy(texts))
        is_boundary = _word_starts(data, self._starts_word)
        # Trailing whitespace is not a word boundary, even if the next text starts with a word.
        is_boundary[offsets - 1] = False
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = binary_array(data, boundaries).dictionary_encode()
        ids, word_offsets = flatten_lists(
            self._look_up(words.dictionary).take(words.indices)
        )
        return ids, word_offsets[np.searchsorted(boundaries, offsets)]

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._word_ids.nbytes > _CACHE_BYTES:
            self._forget()
        word_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        if len(cache_misses):
            cache_indices[cache_misses] = len(self._words) + np.arange(
                len(cache_misses)
            )
            new_words = words.take(cache_misses)
            self._word_ids = pa.concat_arrays(
                [self._word_ids, self._encode_words(new_words)]
            )
            self._words = pa.concat_arrays([self._words, new_words])
        return self._word_ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words, batching those that start with a split boundary, then regroup the ids by byte length."""
        data, offsets = flatten_bytes(words)
        can_concat = _word_starts(data, self._starts_word)[offsets[:-1]] & (
            np.diff(offsets) > 1
        )
        can_concat[::_WORDS_PER_CALL] = False
        batches = binary_array(data, offsets[np.append(~can_concat, True)]).to_pylist()
        ids = np.concatenate([self.encode_one(batch.decode()) for batch in batches])
        return list_array(
            ids, np.searchsorted(lengths_to_offsets(self.token_lengths[ids]), offsets)
        )

    def encode_one(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            np.int32,
        )

    def spell(self, ids: np.ndarray) -> bytes:
        """Decode token ids to raw bytes."""
        return flatten_bytes(self._spellings.take(ids))[0].tobytes()

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text, including special tokens. Invalid UTF-8 is replaced with U+FFFD."""
        ids, offsets = flatten_lists(id_lists)
        data, token_offsets = flatten_bytes(self._spellings.take(ids))
        return decode_utf8_lossy(binary_array(data, token_offsets[offsets]))


def decode_utf8_lossy(values: pa.Array) -> pa.Array:
    """Convert a string or binary array to strings, replacing invalid UTF-8 with U+FFFD."""
    raw = values.cast(pa.binary()).fill_null(b"")
    try:
        return raw.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array(
            [value.decode(errors="replace") for value in raw.to_pylist()], pa.string()
        )


def _word_starts(data: np.ndarray, starts_word: np.ndarray) -> np.ndarray:
    """Return a mask of length ``len(data) + 1`` that marks the last whitespace character before each word."""
    is_start = np.zeros(len(data) + 1, bool)
    candidates = np.flatnonzero(data[:-1] <= 0x20)
    is_start[
        candidates[_IS_WHITESPACE[data[candidates]] & starts_word[data[candidates + 1]]]
    ] = True
    return is_start


def _token_bytes(
    vocabulary: dict[str, int], special_tokens: dict[int, str]
) -> pa.Array:
    """Return each token's bytes by id. Byte-level files keep printable bytes and map the rest to code points 256+."""
    unprintable = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
    code_point_to_byte = {256 + index: byte for index, byte in enumerate(unprintable)}
    token_bytes = [b""] * (max(vocabulary.values()) + 1)
    for token, token_id in vocabulary.items():
        token_bytes[token_id] = (
            token.encode()
            if token_id in special_tokens
            else token.translate(code_point_to_byte).encode("latin-1")
        )
    return pa.array(token_bytes, pa.binary())
