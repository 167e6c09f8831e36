"""Exact substring deduplication (Lee et al., "Deduplicating Training Data...", 2022).

A *window* is a substring of the minimum match length. The job finds exactly the windows with an earlier occurrence:

1. :mod:`~trackspark.llm.repeat_regions` filters out text that cannot repeat, and identical regions are deduplicated.
2. :mod:`~trackspark.llm.prefix_doubling` ranks a sample of the suffixes, one of which starts early in every window.
3. Each window is then identified by that suffix's rank and the few bytes on either side, like unsampled suffixes in the
   difference cover algorithm. Only the first occurrence of each window is kept.

No step collects all occurrences of a string: each is an aggregation with a map-side combine, or a splittable join.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackspark.llm.batches import (
    binary_array,
    flatten_bytes,
    list_array,
    map_slices,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
)
from trackspark.llm.expressions import DOCUMENT_KEY, document_key, let, text_or_empty
from trackspark.llm.minimizers import find_window_runs
from trackspark.llm.prefix_doubling import SuffixSampling, rank_suffixes
from trackspark.llm.repeat_regions import (
    REGION_WINDOWS,
    merge_spans,
    pack_span,
    find_candidate_regions,
)
from trackspark.llm.staging import stage
from trackspark.operators.rows import keep_first

MIN_MATCH_BYTES = 100

# A suffix's windows are tracked in a bitmask that must fit in one long.
_MAX_STRIDE = 62
_SLICE_BYTES = 1 << 18
_PARTITION_POSITIONS = 1 << 43
_REGION_KEY = [*DOCUMENT_KEY, "start"]
_HEADS_SCHEMA = "position long, offsets long, head binary"
_CONTEXTS_SCHEMA = (
    "position long, n_windows int, n_before int, n_sorted int, surroundings binary"
)
_VARIANT_COLUMNS = ("variant_high", "variant_low")
_SPANS_SCHEMA = (
    "doc_order long, doc_hash long, spans array<struct<start: int, end: int>>"
)
_ALL_WINDOWS_MASK = "shiftleft(1L, n_windows) - 1"


def find_duplicate_spans(
    docs: DataFrame, min_bytes: int = MIN_MATCH_BYTES, stride: int | None = None
) -> DataFrame:
    """Return each row as a ``document`` struct, with the maximal ``spans`` of its text that duplicate earlier text.

    Spans are UTF-8 byte ranges ``[start, end)``. A byte is in a span if it lies in a substring of ``min_bytes`` bytes
    that also starts earlier, in the same document or one with a smaller id. Overlapping matches count, and no match
    crosses documents. ``stride`` controls the sparsity of the suffix array and doesn't affect the result.

    Null text is treated as empty. Null ids sort last, and ties on id are broken by a hash of the text. Rows with the
    same id and text count as one document and get the same spans. Other columns pass through, and empty input returns
    no rows.
    """
    stride = stride or min(min_bytes * 3 // 10, _MAX_STRIDE)
    sampling = SuffixSampling(stride, depth=min_bytes - stride + 1)
    if (
        min_bytes < 8
        or not 1 <= stride <= _MAX_STRIDE
        or sampling.head_bytes > sampling.depth
    ):
        raise ValueError(
            f"min_bytes must be at least 8 and 2 * stride + 3, and stride within 1 and {_MAX_STRIDE}"
        )

    regions = find_candidate_regions(
        docs.select(*document_key(), text_or_empty().cast("binary").alias("data")),
        min_bytes,
    )
    unique_regions = stage(_deduplicate_regions(regions, min_bytes))
    region_span = F.array(
        pack_span(F.col("start"), F.col("start") + F.length("data"))
    ).alias("spans")
    duplicate_regions = regions.select(*_REGION_KEY, region_span).join(
        unique_regions.select(*_REGION_KEY), _REGION_KEY, "left_anti"
    )
    duplicate_regions = stage(duplicate_regions.drop("start"), spent=[regions])

    suffixes = map_slices(
        unique_regions.select("region", "data"),
        partial(_sample_suffix_heads, sampling),
        _HEADS_SCHEMA,
        "data",
        _SLICE_BYTES,
    )
    ranks = rank_suffixes(suffixes, sampling)
    ranked_suffixes = stage(
        _with_windows(ranks, unique_regions, min_bytes, sampling), spent=[ranks]
    )
    first_occurrences = _find_first_occurrences(
        ranked_suffixes, unique_regions, min_bytes
    )

    spans_by_doc = (
        _find_duplicate_windows(
            ranked_suffixes, first_occurrences, unique_regions, min_bytes
        )
        .union(duplicate_regions)
        .groupBy(*DOCUMENT_KEY)
    )
    spans = map_slices(
        spans_by_doc.agg(F.flatten(F.collect_set("spans")).alias("spans")),
        _merge,
        _SPANS_SCHEMA,
        "spans",
    )
    spans = stage(
        spans,
        spent=[unique_regions, ranked_suffixes, first_occurrences, duplicate_regions],
    )
    keyed_docs = docs.select(F.struct("*").alias("document"), *document_key())
    return keyed_docs.join(spans, DOCUMENT_KEY, "left").select(
        "document", F.coalesce("spans", F.array()).alias("spans")
    )


def remove_duplicate_spans(
    docs: DataFrame, min_bytes: int = MIN_MATCH_BYTES
) -> DataFrame:
    """Return ``docs`` with the spans found by :func:`find_duplicate_spans` removed from ``text``.

    A character is removed only if all its bytes are duplicated, so the text remains valid UTF-8. Null text stays null,
    and a fully duplicated document is kept with empty text.
    """
    text = F.col("document.text")

    def remove_aligned_spans(data: Column) -> Column:
        def find_char_boundary(offset: Column, step: int) -> Column:
            candidates = F.sequence(offset, offset + 3 * step)
            return F.get(
                F.filter(
                    candidates,
                    lambda pos: ~F.substr(data, pos + 1, F.lit(1)).between(
                        b"\x80", b"\xbf"
                    ),
                ),
                0,
            )

        def shrink_to_char_boundaries(span: Column) -> Column:
            start, end = (
                F.coalesce(find_char_boundary(span[name], step), span[name])
                for name, step in (("start", 1), ("end", -1))
            )
            return F.struct(start.alias("start"), end.alias("end"))

        return remove_byte_spans(
            data, F.transform("spans", shrink_to_char_boundaries)
        ).cast("string")

    deduplicated_text = F.when(
        F.size("spans") > 0, let(text.cast("binary"), remove_aligned_spans)
    ).otherwise(text)
    return (
        find_duplicate_spans(docs, min_bytes)
        .select(F.col("document").withField("text", deduplicated_text).alias("row"))
        .select("row.*")
    )


def remove_byte_spans(data: Column, spans: Column) -> Column:
    """Remove the byte ranges in ``spans``, which must be sorted, from a binary value."""

    def concat_gaps(value: Column, ranges: Column) -> Column:
        starts = F.array_prepend(ranges["end"], 0)
        ends = F.array_append(ranges["start"], F.length(value))
        gaps = F.zip_with(
            starts,
            ends,
            lambda start, end: F.substr(value, start + 1, end - start).cast("string"),
        )
        return F.concat_ws("", gaps).cast("binary")

    return let(
        data, lambda value: let(spans, lambda ranges: concat_gaps(value, ranges))
    )


def _deduplicate_regions(regions: DataFrame, length: int) -> DataFrame:
    """Keep the first region per distinct content and add ``region``, its global start position, in ascending order."""
    unique_regions = keep_first(
        regions.withColumn("digest", F.sha2("data", 256)),
        ["digest"],
        F.struct(*_REGION_KEY),
    )
    index_in_partition = F.monotonically_increasing_id() % 2**33
    position = F.spark_partition_id() * _PARTITION_POSITIONS + index_in_partition * (
        REGION_WINDOWS + length
    )
    return (
        unique_regions.drop("digest")
        .orderBy(*_REGION_KEY)
        .withColumn("region", position)
    )


def _locate_in_region(length: int) -> dict[str, Column]:
    """Return expressions for the ``region`` containing ``position`` and the ``offset`` within it."""
    offset = F.col("position") % _PARTITION_POSITIONS % (REGION_WINDOWS + length)
    return {"region": F.col("position") - offset, "offset": offset}


def _sample_suffix_heads(sampling: SuffixSampling, regions: pa.RecordBatch) -> dict:
    """Return the sampled suffixes. Those near the end of a region have no window and only help rank other suffixes."""
    data, offsets = flatten_bytes(regions["data"])
    minimizers = sampling.choose(data)
    starts = minimizers[run_starts(minimizers)]
    rows = np.minimum(np.searchsorted(offsets, starts, "right"), len(regions)) - 1
    has_head = starts + sampling.head_bytes <= offsets[rows + 1]
    starts, rows = starts[has_head], rows[has_head]
    heads = np.lib.stride_tricks.sliding_window_view(data, sampling.head_bytes)[starts]
    return {
        "position": regions["region"].to_numpy()[rows] + starts - offsets[rows],
        "offsets": sampling.plan(starts, offsets[rows + 1], minimizers)[0],
        "head": binary_array(
            heads.ravel(), np.arange(len(starts) + 1) * sampling.head_bytes
        ),
    }


def _extract_contexts(
    length: int, sampling: SuffixSampling, regions: pa.RecordBatch
) -> dict:
    data, offsets = flatten_bytes(regions["data"])
    minimizers = sampling.choose(data)
    rows, first_window, n_windows = find_window_runs(
        minimizers[: len(data) - length + 1], offsets, length
    )
    starts = minimizers[first_window]
    _, ends = sampling.plan(starts, offsets[rows + 1], minimizers)
    context_lengths = np.column_stack(
        [starts - first_window, first_window + n_windows - 1 + length - ends]
    ).ravel()
    context_bytes = data[
        concat_ranges(np.column_stack([first_window, ends]).ravel(), context_lengths)
    ]
    return {
        "position": regions["region"].to_numpy()[rows] + starts - offsets[rows],
        "n_windows": n_windows,
        "n_before": starts - first_window,
        "n_sorted": ends - starts,
        "surroundings": binary_array(
            context_bytes, lengths_to_offsets(context_lengths)[::2]
        ),
    }


def _with_windows(
    ranks: DataFrame, regions: DataFrame, length: int, sampling: SuffixSampling
) -> DataFrame:
    """Join each ranked suffix with the run of ``n_windows`` windows that selected it.

    The first window starts ``n_before`` bytes before the suffix. The rank identifies ``n_sorted`` bytes of each window,
    and the remaining context bytes determine the suffix's variant.
    """
    extract_contexts = partial(_extract_contexts, length, sampling)
    windows = map_slices(
        regions.select("region", "data"),
        extract_contexts,
        _CONTEXTS_SCHEMA,
        "data",
        _SLICE_BYTES,
    )
    return (
        windows.withColumns(_hash_variant("n_before", "surroundings"))
        .drop("surroundings")
        .join(ranks, "position")
    )


def _hash_variant(*cols: Column | str) -> dict[str, Column]:
    """Hash ``cols`` into a 128-bit digest, which is cheaper to shuffle and group by than the raw bytes."""
    return {name: F.xxhash64(F.lit(name), *cols) for name in _VARIANT_COLUMNS}


def _find_first_occurrences(
    ranked_suffixes: DataFrame, regions: DataFrame, length: int
) -> DataFrame:
    """Return the ``position`` of each suffix with first-occurrence windows, and a ``fresh`` bitmask of those windows.

    Suffixes with the same rank and variant have identical windows, so only the earliest is considered. Windows are
    compared individually only when a rank has multiple variants, which happens near the ends of a repeated substring.
    """
    variants = ranked_suffixes.groupBy(
        "rank", "n_windows", "n_before", "n_sorted", *_VARIANT_COLUMNS
    )
    variants = stage(
        variants.agg(F.min("position").alias("position")).drop(*_VARIANT_COLUMNS)
    )
    variant_counts = variants.groupBy("rank").agg(
        F.count("*").alias("n_variants"),
        F.min("position").alias("position"),
        F.min("n_windows").alias("n_windows"),
    )
    variant_counts = stage(variant_counts)
    single_variant_masks = variant_counts.where("n_variants = 1").select(
        "position", F.expr(_ALL_WINDOWS_MASK).alias("fresh")
    )
    n_left = F.col("n_before") - F.col("bit")
    left_context = F.substr("data", F.col("offset") - n_left + 1, n_left)
    right_context = F.substr(
        "data",
        F.col("offset") + F.col("n_sorted") + 1,
        length - n_left - F.col("n_sorted"),
    )
    multi_variant_masks = (
        variants.join(variant_counts.where("n_variants > 1"), "rank", "left_semi")
        .withColumns(_locate_in_region(length))
        .join(regions, "region")
        .withColumn("bit", F.explode(F.sequence(F.lit(0), F.col("n_windows") - 1)))
        .withColumns(_hash_variant(n_left, left_context, right_context))
        .groupBy("rank", *_VARIANT_COLUMNS)
        .agg(
            F.min("position").alias("position"),
            F.min_by("bit", "position").alias("bit"),
        )
        .groupBy("position")
        .agg(F.expr("bit_or(shiftleft(1L, bit))").alias("fresh"))
    )
    return stage(
        single_variant_masks.union(multi_variant_masks),
        spent=[variants, variant_counts],
    )


def _find_duplicate_windows(
    ranked_suffixes: DataFrame,
    first_occurrences: DataFrame,
    regions: DataFrame,
    length: int,
) -> DataFrame:
    """Return the ``spans`` of duplicate windows per region. A suffix's windows overlap, so they form a single span."""
    first_bit = F.expr("bit_count((later & -later) - 1)")
    last_bit = F.expr("length(bin(later)) - 1")
    first_window = F.col("offset") - F.col("n_before")
    spans_by_region = (
        ranked_suffixes.join(first_occurrences, "position", "left")
        .withColumns(
            {
                "later": F.expr(f"({_ALL_WINDOWS_MASK}) & ~coalesce(fresh, 0)"),
                **_locate_in_region(length),
            }
        )
        .where("later != 0")
        .groupBy("region")
        .agg(
            F.collect_list(
                pack_span(first_window + first_bit, first_window + last_bit + length)
            ).alias("spans")
        )
    )
    doc_relative_spans = F.transform(
        "spans", lambda span: span + pack_span(F.col("start"), F.col("start"))
    )
    return spans_by_region.join(regions, "region").select(
        *DOCUMENT_KEY, doc_relative_spans.alias("spans")
    )


def _merge(batch: pa.RecordBatch) -> dict:
    rows, starts, ends = merge_spans(batch["spans"])
    spans = pa.StructArray.from_arrays(
        [starts.astype(np.int32), ends.astype(np.int32)], ["start", "end"]
    )
    return {
        "doc_order": batch["doc_order"],
        "doc_hash": batch["doc_hash"],
        "spans": list_array(spans, np.searchsorted(rows, np.arange(len(batch) + 1))),
    }
