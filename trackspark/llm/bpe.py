"""Distributed BPE encoding by tree merge, and decoding.

A long text is recursively bisected, at arbitrary characters, into short leaves. The leaves are distributed across the
cluster and encoded independently. Adjacent halves are then merged bottom-up: a window around each boundary is
re-encoded and widened until it aligns exactly with both sides. The ids match those of the unsplit text.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackspark.llm.batches import (
    flatten_lists,
    list_array,
    map_slices,
    lengths_to_offsets,
    concat_ranges,
)
from trackspark.llm.codec import Codec, Vocabulary, decode_utf8_lossy
from trackspark.llm.expressions import select_texts

LEAF_CHARS = 32_768
_INITIAL_WINDOW_TOKENS = 64
_SLICE_TOKENS = 1 << 20
_ENCODED_SCHEMA = "doc_id long, ids array<int>"
_DECODED_SCHEMA = f"{_ENCODED_SCHEMA}, text string"


def encode_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    leaf_chars: int = LEAF_CHARS,
    decode: bool = False,
) -> DataFrame:
    """Return ``doc_id`` and the token ``ids`` of the full text for each row. No special tokens are added.

    With ``decode``, return the output of :func:`decode_documents` without needing a second Python worker per task.

    Texts of at most ``leaf_chars`` characters are not split or shuffled; the ids never depend on this setting. Null or
    empty texts produce no ids. Duplicate rows and rows with a null id are encoded normally. Other columns are ignored,
    and empty input returns no rows.
    """
    if leaf_chars < 1:
        raise ValueError("leaf_chars must be positive")
    texts = select_texts(docs)
    is_long = F.length("text") > leaf_chars
    key_schema = "doc_id long, text_digest string, leaf int"

    long_texts = texts.where(is_long).withColumn("text_digest", F.sha2("text", 256))
    leaves = map_slices(
        long_texts,
        partial(_split_into_leaves, leaf_chars),
        f"{key_schema}, text string",
        "text",
    )
    deduped = leaves.groupBy(*leaves.columns).agg(F.count("*").alias("n_rows"))
    trees = (
        map_slices(
            deduped,
            partial(_encode_batch, vocabulary),
            f"{key_schema}, n_rows long, ids array<int>",
            "text",
        )
        .groupBy("doc_id", "text_digest", "n_rows")
        .agg(
            F.sort_array(F.collect_list(F.struct("leaf", "ids")))["ids"].alias("leaves")
        )
    )

    def build_output(
        df: DataFrame,
        step: Callable[[Vocabulary, pa.RecordBatch], dict],
        *sizing: str | int,
    ) -> DataFrame:
        if decode:
            return map_slices(
                df,
                lambda batch: _decode_batch(vocabulary, step(vocabulary, batch)),
                _DECODED_SCHEMA,
                *sizing,
            )
        return map_slices(df, partial(step, vocabulary), _ENCODED_SCHEMA, *sizing)

    merged = build_output(
        trees, _merge_encoded_trees, "leaves", _SLICE_TOKENS // leaf_chars + 1
    )
    return build_output(texts.where(~is_long), _encode_batch, "text").unionByName(
        merged
    )


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id``, ``ids`` and the decoded ``text`` for each row. Null ids decode to an empty string."""
    return map_slices(
        encoded.select("doc_id", "ids"),
        partial(_decode_batch, vocabulary),
        _DECODED_SCHEMA,
        "ids",
        _SLICE_TOKENS,
    )


def _encode_batch(vocabulary: Vocabulary, batch: pa.RecordBatch) -> dict:
    return dict(
        zip(batch.column_names, batch.columns),
        ids=list_array(*vocabulary.codec().encode(batch["text"])),
    )


def _decode_batch(vocabulary: Vocabulary, encoded: pa.RecordBatch | dict) -> dict:
    return {
        "doc_id": encoded["doc_id"],
        "ids": encoded["ids"],
        "text": vocabulary.codec().decode(encoded["ids"]),
    }


def bisect_text(text: str, leaf_chars: int) -> list[str]:
    if len(text) <= leaf_chars:
        return [text]
    return bisect_text(text[: len(text) // 2], leaf_chars) + bisect_text(
        text[len(text) // 2 :], leaf_chars
    )


def _split_into_leaves(leaf_chars: int, batch: pa.RecordBatch) -> dict:
    trees = [
        bisect_text(text, leaf_chars)
        for text in decode_utf8_lossy(batch["text"]).to_pylist()
    ]
    n_leaves = np.array([len(leaves) for leaves in trees])
    row_indices = np.repeat(np.arange(len(trees)), n_leaves)
    return {
        "doc_id": batch["doc_id"].take(row_indices),
        "text_digest": batch["text_digest"].take(row_indices),
        "leaf": concat_ranges(0, n_leaves),
        "text": [leaf for leaves in trees for leaf in leaves],
    }


def _merge_encoded_trees(vocabulary: Vocabulary, batch: pa.RecordBatch) -> dict:
    trees = (flatten_lists(leaves.values) for leaves in batch["leaves"])
    ids = pa.array(
        [
            merge_encoded_leaves(vocabulary.codec(), np.split(flat, offsets[1:-1]))
            for flat, offsets in trees
        ]
    )
    row_indices = np.repeat(np.arange(len(batch)), batch["n_rows"].to_numpy())
    return {"doc_id": batch["doc_id"].take(row_indices), "ids": ids.take(row_indices)}


def merge_encoded_leaves(codec: Codec, leaves: Sequence[np.ndarray]) -> np.ndarray:
    """Merge the token ids of consecutive leaves into the encoding of the full text."""
    if len(leaves) == 1:
        return leaves[0]
    mid = len(leaves) // 2
    return _merge_encodings(
        codec,
        merge_encoded_leaves(codec, leaves[:mid]),
        merge_encoded_leaves(codec, leaves[mid:]),
    )


def _merge_encodings(codec: Codec, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    window_radius = _INITIAL_WINDOW_TOKENS
    while True:
        start = _find_char_boundary(codec, left, max(len(left) - window_radius, 0), -1)
        stop = _find_char_boundary(codec, right, min(window_radius, len(right)), 1)
        window = codec.encode_one(
            (codec.spell(left[start:]) + codec.spell(right[:stop])).decode()
        )
        left_match = (
            _find_aligned_token(codec, left[start:], window) if start else (0, 0)
        )
        right_match = (
            _find_aligned_token(codec, right[:stop][::-1], window[::-1])
            if stop < len(right)
            else (0, 0)
        )
        if left_match and right_match:
            middle = window[left_match[1] : len(window) - right_match[1]]
            return np.concatenate(
                [left[: start + left_match[0]], middle, right[stop - right_match[0] :]]
            )
        window_radius *= 2


def _find_char_boundary(codec: Codec, ids: np.ndarray, index: int, step: int) -> int:
    """Return the nearest token index, in the direction of ``step``, that falls on a UTF-8 character boundary."""
    while index < len(ids) and codec.spell(ids[index : index + 1])[0] & 0xC0 == 0x80:
        index += step
    return index


def _find_aligned_token(
    codec: Codec, side: np.ndarray, window: np.ndarray
) -> tuple[int, int] | None:
    """Return the indices of a token at the same byte offset in both sequences, away from the ends of ``side``.

    One match is sufficient. A sequence is a text's BPE encoding if and only if every adjacent token pair is the
    encoding of its own bytes, and after splicing at a shared token, every adjacent pair comes from a valid encoding.
    """
    side_pos, window_pos = (
        lengths_to_offsets(codec.token_lengths[ids]) for ids in (side, window)
    )
    _, side_idx, window_idx = np.intersect1d(
        side_pos[:-1], window_pos[:-1], assume_unique=True, return_indices=True
    )
    is_interior = (side_pos[side_idx] >= codec.context_bytes) & (
        side_pos[side_idx + 1] <= side_pos[-1] - codec.context_bytes
    )
    matches = np.flatnonzero(is_interior & (side[side_idx] == window[window_idx]))
    return (side_idx[matches[0]], window_idx[matches[0]]) if len(matches) else None
