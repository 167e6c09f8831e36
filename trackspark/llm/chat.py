"""Encode chat conversations as token ids with a loss mask.

A turn is ``<|im_start|>role\\ntext<|im_end|>\\n``. The formatted string is never materialised. Roles and texts are
encoded separately, markers are inserted as reserved ids, and the mask is derived from prefix sums of segment lengths.
As a result, no token spans a mask boundary, and message text cannot inject a marker.
"""

from __future__ import annotations

import re
from collections.abc import Collection
from functools import partial
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackspark.llm.batches import (
    flatten_lists,
    list_array,
    list_slices,
    map_slices,
    lengths_to_offsets,
    concat_ranges,
)
from trackspark.llm.codec import Vocabulary, decode_utf8_lossy
from trackspark.llm.expressions import MAX_DOC_ID, text_or_empty
from trackspark.operators import scans
from trackspark.operators.groups import SkewAwareGroups

TURNS_PER_PART = 512
_SLICE_TURNS, _SLICE_TOKENS = 4096, 1 << 20
_PART_COLUMNS = ("conv_id", "part", "n_parts")
_FORMATTED_SCHEMA = "conv_id long, part long, n_parts long, input_ids array<int>, loss_mask array<boolean>"
_PARSED_SCHEMA = (
    "conv_id long, part long, n_parts long, turns array<struct<role: string, text: string>>, "
    "loss_texts array<string>, formatted_chars long"
)


class ChatTemplate:
    """Defines the turn markers and which tokens contribute to the loss.

    A marker uses its special token id if the vocabulary has one, and otherwise an id just past the vocabulary's end.
    The loss mask covers the texts of ``loss_roles``, plus their end markers if ``learn_to_stop`` is set.
    """

    def __init__(
        self,
        vocabulary: Vocabulary,
        start: str = "<|im_start|>",
        end: str = "<|im_end|>",
        loss_roles: Collection[str] = ("assistant",),
        learn_to_stop: bool = False,
    ):
        control_tokens = sorted({start, end, *vocabulary.special_tokens})
        if start == end or any(
            len(token) < 2 or "\\" in token for token in control_tokens
        ):
            raise ValueError(
                "control strings must differ, have two characters or more, and hold no backslash"
            )
        self.vocabulary = vocabulary
        self.start = start
        self.end = end
        self.learned_roles = frozenset(loss_roles)
        self.learn_to_stop = learn_to_stop
        self.start_id = vocabulary.special_tokens.get(start, vocabulary.size)
        self.end_id = vocabulary.special_tokens.get(end, vocabulary.size + 1)
        # Match the first character of a control token, whether or not backslashes follow it.
        pattern = "|".join(
            rf"{re.escape(token[0])}(?=\\*{re.escape(token[1:])})"
            for token in control_tokens
        )
        self._unescaped = re.compile(f"({pattern})")
        self._escaped = re.compile(rf"({pattern})\\")

    def escape(self, text: str) -> str:
        """Insert a backslash after the first character of each control token, even if it is already escaped."""
        return self._unescaped.sub(r"\1\\", text)

    def unescape(self, text: str) -> str:
        return self._escaped.sub(r"\1", text)

    def header(self, role: str) -> str:
        """Return the header line for a role. Newlines in the role are percent-encoded."""
        return self.escape(role).replace("%", "%25").replace("\n", "%0A") + "\n"

    def parse_turn(self, body: str) -> dict[str, str]:
        """Parse the role and text from the content between a turn's markers."""
        header, _, text = body.partition("\n")
        return {"role": self.unescape(unquote(header)), "text": self.unescape(text)}


def format_conversations(
    turns: DataFrame, template: ChatTemplate, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Encode ``(conv_id, turn, role, text)`` rows as ``(conv_id, part, n_parts, input_ids, loss_mask)`` rows.

    A conversation normally produces one row, part 0. One with more than ``turns_per_part`` turns is split into
    ``n_parts`` rows to distribute it across tasks; concatenating the parts in order gives its full encoding.

    Turns are ordered by ``turn``, nulls last. Ties are broken by role, the first 64 characters of the text, then its
    hash. Duplicate rows are kept as separate turns. A null role or text is treated as empty, and rows with a null
    ``conv_id`` form one conversation. Other columns are ignored, and empty input returns no rows.
    """
    role = text_or_empty("role")
    text = text_or_empty()
    keyed = turns.select(
        F.col("conv_id").cast("long"),
        text_or_empty("conv_id").alias("conversation"),
        F.coalesce(F.col("turn").cast("long"), F.lit(MAX_DOC_ID)).alias("turn"),
        role,
        F.left(text, F.lit(64)).alias("opening"),
        F.xxhash64(text).alias("text_hash"),
        text,
    )
    ordered = SkewAwareGroups.of(keyed, "conversation").ordered_by(
        "turn", "role", "opening", "text_hash"
    )
    numbered = ordered.scan(
        place=scans.position(), n_turns=scans.group_size()
    ).with_columns(
        {
            "part": F.expr(f"place div {turns_per_part}"),
            "n_parts": F.expr(f"(n_turns - 1) div {turns_per_part} + 1"),
        }
    )
    sorted_turns = F.sort_array(F.collect_list(F.struct("place", "role", "text")))
    parts = numbered.aggregate(
        ["conversation", *_PART_COLUMNS], turns=sorted_turns
    ).drop("conversation")
    return map_slices(
        parts,
        partial(_encode_parts, template),
        _FORMATTED_SCHEMA,
        "turns",
        _SLICE_TURNS,
    )


def parse_conversations(formatted: DataFrame, template: ChatTemplate) -> DataFrame:
    """Invert :func:`format_conversations` using only the token ids and loss mask.

    For each part, return its ``turns``, the unescaped text of each loss mask span excluding markers (``loss_texts``),
    and the length of its formatted string (``formatted_chars``).

    A null role or text is returned as empty, and a part with no text in the loss has empty ``loss_texts``. Each row,
    including duplicates, is parsed independently and in full. Other columns are ignored; empty input returns no rows.
    """
    parts = formatted.select(*_PART_COLUMNS, "input_ids", "loss_mask")
    return map_slices(
        parts,
        partial(_decode_parts, template),
        _PARSED_SCHEMA,
        "input_ids",
        _SLICE_TOKENS,
    )


def _encode_parts(template: ChatTemplate, parts: pa.RecordBatch) -> dict:
    codec = template.vocabulary.codec()
    turns = parts["turns"].flatten()
    roles, texts = (
        decode_utf8_lossy(turns.field(name)).to_pylist() for name in ("role", "text")
    )
    marker_offsets = np.arange(len(turns) + 1)
    segments = [
        (template.start_id, marker_offsets),
        codec.encode(pa.array([template.header(role) for role in roles])),
        codec.encode(pa.array([template.escape(text) for text in texts])),
        (template.end_id, marker_offsets),
        codec.encode(pa.array(["\n"] * len(turns))),
    ]
    lengths = np.column_stack([np.diff(offsets) for _, offsets in segments])
    segment_offsets = lengths_to_offsets(lengths.ravel())
    starts = segment_offsets[:-1].reshape(lengths.shape)
    ids = np.empty(segment_offsets[-1], np.int32)
    for (segment_ids, _), segment_starts, segment_lengths in zip(
        segments, starts.T, lengths.T
    ):
        ids[concat_ranges(segment_starts, segment_lengths)] = segment_ids

    _, _, text_starts, text_ends, _ = starts[
        [role in template.learned_roles for role in roles]
    ].T
    mask_deltas = np.zeros(len(ids), np.int8)
    mask_deltas[text_starts] += 1
    mask_deltas[text_ends + template.learn_to_stop] -= 1
    part_offsets = segment_offsets[
        lengths_to_offsets(parts["turns"].value_lengths().to_numpy()) * len(segments)
    ]
    return {
        **{name: parts[name] for name in _PART_COLUMNS},
        "input_ids": list_array(ids, part_offsets),
        "loss_mask": list_array(np.cumsum(mask_deltas) > 0, part_offsets),
    }


def _decode_parts(template: ChatTemplate, parts: pa.RecordBatch) -> dict:
    codec = template.vocabulary.codec()
    (ids, part_offsets), (mask, _) = flatten_lists(parts["input_ids"]), flatten_lists(
        parts["loss_mask"]
    )
    turn_starts = np.flatnonzero(ids == template.start_id)
    turn_ends = np.flatnonzero(ids == template.end_id)
    bodies = codec.decode(
        list_slices(ids, turn_starts + 1, turn_ends - turn_starts - 1)
    ).to_pylist()
    turn_offsets = np.searchsorted(turn_starts, part_offsets)

    is_text = (ids != template.start_id) & (ids != template.end_id)
    span_starts, span_ends = (
        np.flatnonzero(np.diff(mask & is_text, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    span_texts = codec.decode(
        list_slices(ids, span_starts, span_ends - span_starts)
    ).to_pylist()
    loss_texts = pa.array([template.unescape(text) for text in span_texts], pa.string())

    without_markers = codec.decode(
        list_array(ids[is_text], lengths_to_offsets(is_text)[part_offsets])
    )
    marker_chars = np.diff(turn_offsets) * len(template.start + template.end)
    return {
        **{name: parts[name] for name in _PART_COLUMNS},
        "turns": list_array(
            pa.array([template.parse_turn(body) for body in bodies]), turn_offsets
        ),
        "loss_texts": list_array(
            loss_texts, np.searchsorted(span_starts, part_offsets)
        ),
        "formatted_chars": pc.utf8_length(without_markers).to_numpy() + marker_chars,
    }
