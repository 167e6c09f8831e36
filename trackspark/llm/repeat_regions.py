"""A lossless prefilter that drops text which cannot be duplicated before the suffix sort.

Each window of the minimum match length is fingerprinted by its minimizer, a substring selected by content. Equal
windows get equal fingerprints, so a window whose fingerprint occurs once is unique. The filter only selects
candidates: a hash collision just lets some extra text through.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackspark.llm.batches import (
    binary_slices,
    flatten_bytes,
    flatten_lists,
    map_batches,
    map_slices,
    offsets_to_row_indices,
    concat_ranges,
)
from trackspark.llm.minimizers import (
    compute_minimizers,
    find_window_runs,
    sliding_word_view,
)
from trackspark.llm.staging import stage

REGION_WINDOWS = 1 << 14
_CHUNK_BYTES = 1 << 17
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def find_candidate_regions(texts: DataFrame, length: int) -> DataFrame:
    """Return regions covering all repeated windows, as ``doc_order``, ``doc_hash``, ``start`` and ``data``.

    ``texts`` must have the two key columns and ``data``. Long regions are split, and no window is in more than one.
    """
    schema = "fingerprint long, doc_hash long, start int, n_bytes int"
    fingerprints = stage(
        map_batches(
            texts.select("doc_hash", "data"),
            partial(_fingerprint_windows, length),
            schema,
        )
    )
    repeated = stage(
        fingerprints.groupBy("fingerprint").count().where("count > 1").drop("count")
    )
    candidates = fingerprints.join(repeated, "fingerprint", "left_semi")
    spans = F.collect_set(
        pack_span(F.col("start"), F.col("start") + F.col("n_bytes"))
    ).alias("spans")
    spans_by_doc = stage(
        candidates.groupBy("doc_hash").agg(spans), spent=[fingerprints, repeated]
    )
    schema = "doc_order long, doc_hash long, start long, data binary"
    regions = map_slices(
        texts.join(spans_by_doc, "doc_hash"),
        partial(_extract_regions, length),
        schema,
        "data",
    )
    return stage(regions, spent=[spans_by_doc])


def pack_span(start: Column, end: Column) -> Column:
    """Pack a byte range into a single long, which is cheaper to aggregate than a struct."""
    return F.shiftleft(start.cast("long"), 32) + end


def merge_spans(spans: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge each row's overlapping or adjacent packed spans and return row indices, starts and ends, in order."""
    packed, offsets = flatten_lists(spans)
    row_bases = offsets_to_row_indices(offsets) << 32
    starts = np.sort(row_bases + (packed >> 32))
    ends = np.sort(row_bases + (packed & 0xFFFFFFFF))
    is_start = np.ones(len(packed), bool)
    is_end = np.ones(len(packed), bool)
    is_start[1:] = is_end[:-1] = starts[1:] > ends[:-1]
    return (
        starts[is_start] >> 32,
        starts[is_start] & 0xFFFFFFFF,
        ends[is_end] & 0xFFFFFFFF,
    )


def _fingerprint_windows(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    n_words = max(length // 20, 1)
    for batch in batches:
        (data, offsets), doc_hashes = (
            flatten_bytes(batch["data"]),
            batch["doc_hash"].to_numpy(),
        )
        for chunk_start in range(0, len(data) - length + 1, _CHUNK_BYTES):
            chunk = data[chunk_start : chunk_start + _CHUNK_BYTES + length - 1]
            minimizers = compute_minimizers(chunk, length - 8 * n_words + 1)[
                : len(chunk) - length + 1
            ]
            rows, first_window, n_windows = find_window_runs(
                minimizers, offsets - chunk_start, length
            )
            fingerprints = np.zeros(len(rows), np.uint64)
            for word in range(n_words):
                fingerprints = (
                    fingerprints
                    ^ sliding_word_view(chunk, 8)[minimizers[first_window] + 8 * word]
                ) * _HASH_MULTIPLIER
                fingerprints ^= fingerprints >> np.uint64(29)
            yield {
                "fingerprint": fingerprints.view(np.int64),
                "doc_hash": doc_hashes[rows],
                "start": chunk_start + first_window - offsets[rows],
                "n_bytes": n_windows + length - 1,
            }


def _extract_regions(length: int, batch: pa.RecordBatch) -> dict:
    data, offsets = flatten_bytes(batch["data"])
    rows, starts, ends = merge_spans(batch["spans"])
    # Clamp to the document length, since documents with colliding hashes receive each other's spans.
    ends = np.minimum(ends, np.diff(offsets)[rows])
    n_regions = np.maximum((ends - starts - length) // REGION_WINDOWS + 1, 0)
    rows, starts, ends = (
        np.repeat(values, n_regions) for values in (rows, starts, ends)
    )
    starts += concat_ranges(0, n_regions) * REGION_WINDOWS
    return {
        "doc_order": batch["doc_order"].take(rows),
        "doc_hash": batch["doc_hash"].take(rows),
        "start": starts,
        "data": binary_slices(
            data,
            offsets[rows] + starts,
            np.minimum(ends - starts, REGION_WINDOWS + length - 1),
        ),
    }
