"""Exact frequent phrase counting using set-oriented mining (Houtsma and Swami, SETM, 1995).

Each phrase length has a staged relation of occurrences ``(piece, position, phrase)``, sorted by text segment
(``piece``) and position. Each pass counts the phrases, semi-joins the relation with the frequent ones, and merge-joins
the result with itself on segment and adjacent position to produce the relation for the next length. A phrase is
therefore counted only if both its prefix and its suffix are frequent.

A relation has a row for nearly every word in the corpus, so it is stored in columnar blocks of whole texts. Segments
never span blocks, so the merge join needs no shuffle. For counting, each block sends one row of partial counts to each
hash bucket. This avoids skew, since even the most frequent phrase has only one entry per block. Phrases are compared
by their bytes; hashes are used only for bucketing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackspark.llm.batches import (
    binary_array,
    flatten_bytes,
    list_array,
    map_batches,
    map_group_pairs,
    map_groups,
    map_slices,
    lengths_to_offsets,
    offsets_to_row_indices,
    unpack_numbers,
    concat_ranges,
    run_starts,
    repartition_and_group,
)
from trackspark.llm.expressions import text_or_empty
from trackspark.llm.staging import stage
from trackspark.llm.words import hash_strings, is_any_of, split_words
from trackspark.scratch import discard_stage

UNDETERMINED_LANG = "und"
SEGMENT_DELIMITERS = b".,;:!?\n\v\f\r"
WORD_DELIMITERS = b" \t"

BLOCK_BYTES = 4 << 20
BUCKET_ENTRIES = 1 << 20

# Each block is one large, already compressed value, and Parquet buffers a file's rows in memory on write and read.
_BLOCK_WRITE_OPTIONS = {"maxRecordsPerFile": 4, "compression": "none"}
_BLOCK_SCHEMA = "occurrences binary, n_phrases long"
_PARTIAL_COUNTS_SCHEMA = (
    "bucket long, block long, phrases binary, numbers binary, counts binary"
)
_MERGED_COUNTS_SCHEMA = (
    "phrase array<binary>, count array<long>, block array<long>, numbers array<binary>"
)


@dataclass(frozen=True)
class PhraseCounts:
    """Frequent phrase counts and word totals per language.

    Attributes:
        phrases: One row per frequent phrase, with ``lang``, ``phrase``, ``n_words`` and ``count``.
        totals: One row per ``lang``, with its total word count ``n``.
    """

    phrases: DataFrame
    totals: DataFrame


def count_phrases(
    docs: DataFrame,
    max_words: int,
    min_count: int,
    block_bytes: int = BLOCK_BYTES,
    bucket_entries: int = BUCKET_ENTRIES,
) -> PhraseCounts:
    """Count, per language, every phrase of 1 to ``max_words`` words that occurs at least ``min_count`` times.

    The full ``text`` is ASCII-lowercased, then split into segments on ``SEGMENT_DELIMITERS`` and into words on
    ``WORD_DELIMITERS``. Phrases never span segments, and overlapping occurrences are counted. Null text is treated as
    empty, a null or missing ``lang`` defaults to ``UNDETERMINED_LANG``, and duplicate rows are counted separately.
    Other columns are ignored.
    """
    lang = F.col("lang").cast("string") if "lang" in docs.columns else F.lit(None)
    # Internally, each phrase is prefixed with its language, URL-encoded so that it is always a single word.
    texts = docs.select(
        F.url_encode(F.coalesce(lang, F.lit(UNDETERMINED_LANG))).alias("lang"),
        text_or_empty(),
    )
    schema = f"{_BLOCK_SCHEMA}, lang array<string>, n array<long>"
    relation = _persist(
        map_slices(texts, _build_unigram_block, schema, "text", block_bytes)
    )
    word_counts = relation.select(F.inline(F.arrays_zip("lang", "n")))
    totals = stage(
        word_counts.groupBy(F.url_decode("lang").alias("lang")).agg(
            F.sum("n").alias("n")
        )
    )

    counts_by_length = []
    for n_words in range(1, max_words + 1):
        n_blocks, n_entries = relation.agg(
            F.count("*"), F.zeroifnull(F.sum("n_phrases"))
        ).first()
        n_buckets = (
            n_entries // bucket_entries
            + docs.sparkSession.sparkContext.defaultParallelism
        )
        blocks = relation.select("block", "occurrences")
        partial_counts = repartition_and_group(
            map_batches(
                blocks,
                partial(_compute_partial_counts, n_buckets),
                _PARTIAL_COUNTS_SCHEMA,
            ),
            n_buckets,
            "bucket",
        )
        counts = stage(
            map_groups(
                partial_counts,
                partial(_merge_partial_counts, min_count),
                _MERGED_COUNTS_SCHEMA,
            )
        )
        counts_by_length.append(
            counts.select(
                F.inline(F.arrays_zip("phrase", "count")),
                F.lit(n_words).alias("n_words"),
            )
        )
        if n_words < max_words:
            frequent_ids = counts.select(F.inline(F.arrays_zip("block", "numbers")))
            grouped_inputs = (
                repartition_and_group(df, n_blocks // 4, "block")
                for df in (blocks, frequent_ids)
            )
            relation = _persist(
                map_group_pairs(*grouped_inputs, _extend_phrases, _BLOCK_SCHEMA),
                relation,
            )
    discard_stage(relation)

    parts = F.split(F.col("phrase").cast("string"), " ", 2)
    decoded_cols = F.url_decode(parts[0]).alias("lang"), parts[1].alias("phrase")
    return PhraseCounts(
        reduce(DataFrame.union, counts_by_length).select(
            *decoded_cols, "n_words", "count"
        ),
        totals,
    )


def _persist(blocks: DataFrame, *stages_to_discard: DataFrame) -> DataFrame:
    """Stage a relation, assigning block ids at write time so that later task retries cannot change them."""
    return stage(
        blocks.withColumn("block", F.monotonically_increasing_id()),
        stages_to_discard,
        **_BLOCK_WRITE_OPTIONS,
    )


def _serialise_block(
    segment_ids: np.ndarray,
    positions: np.ndarray,
    prefixes: pa.DictionaryArray,
    words: pa.DictionaryArray,
) -> dict:
    """Serialise a block of occurrences to Arrow IPC, forming each phrase by appending a word to its prefix."""
    n_words = max(len(words.dictionary), 1)
    pairs = pa.array(
        prefixes.indices.to_numpy().astype(np.int64) * n_words
        + words.indices.to_numpy()
    ).dictionary_encode()
    prefix_ids, word_ids = np.divmod(pairs.dictionary.to_numpy(), n_words)
    phrases = pc.binary_join_element_wise(
        prefixes.dictionary.take(prefix_ids), words.dictionary.take(word_ids), b" "
    )
    columns = [
        segment_ids.astype(np.int32),
        positions.astype(np.int32),
        _dictionary_array(pairs.indices, phrases),
    ]
    occurrences = pa.record_batch(columns, ["piece", "position", "phrase"])
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, occurrences.schema, options=options) as writer:
        writer.write_batch(occurrences)
    return {"occurrences": [sink.getvalue().to_pybytes()], "n_phrases": [len(phrases)]}


def _deserialise_block(payload: pa.BinaryScalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(
        payload.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()


def _dictionary_array(
    indices: np.ndarray | pa.Array, dictionary: pa.Array
) -> pa.DictionaryArray:
    return pa.DictionaryArray.from_arrays(indices, dictionary, safe=False)


def _build_unigram_block(texts: pa.RecordBatch) -> dict:
    """Build one block of the unigram relation, along with its word count per language."""
    words = split_words(
        pc.ascii_lower(texts["text"]), SEGMENT_DELIMITERS + WORD_DELIMITERS
    )
    text_indices = offsets_to_row_indices(words.edges)
    segment_ends = np.flatnonzero(
        is_any_of(flatten_bytes(texts["text"])[0], SEGMENT_DELIMITERS)
    )
    segment_ids = text_indices + np.searchsorted(segment_ends, words.starts)
    positions = concat_ranges(
        0, np.diff(run_starts(segment_ids), append=len(segment_ids))
    )
    langs = texts["lang"].cast(pa.binary()).dictionary_encode().take(text_indices)
    word_counts = np.bincount(langs.indices.to_numpy(), minlength=len(langs.dictionary))
    block = _serialise_block(
        segment_ids, positions, langs, _dictionary_array(words.numbers, words.spellings)
    )
    return block | {"lang": [langs.dictionary.cast(pa.string())], "n": [word_counts]}


def _compute_partial_counts(
    n_buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    """Yield the distinct phrases (newline-delimited), their block-local ids and their counts per block and bucket."""
    for block_id, payload in (
        row
        for batch in batches
        for row in zip(batch["block"].to_pylist(), batch["occurrences"])
    ):
        phrases = _deserialise_block(payload)["phrase"]
        buckets = (hash_strings(phrases.dictionary) % np.uint64(n_buckets)).astype(
            np.min_scalar_type(n_buckets)
        )
        phrase_ids = np.argsort(buckets, kind="stable").astype(np.uint32)
        offsets = np.append(run_starts(buckets[phrase_ids]), len(phrase_ids))
        yield {
            "bucket": buckets[phrase_ids[offsets[:-1]]],
            "block": np.full(len(offsets) - 1, block_id),
            "phrases": pc.binary_join(
                list_array(phrases.dictionary.take(phrase_ids), offsets), b"\n"
            ),
            "numbers": binary_array(phrase_ids, offsets),
            "counts": binary_array(
                np.bincount(phrases.indices.to_numpy())[phrase_ids].astype(np.uint32),
                offsets,
            ),
        }


def _merge_partial_counts(min_count: int, tallies: pa.Table) -> dict:
    """Merge a bucket's partial counts into one row of frequent phrases, their totals and their ids in each block."""
    phrases = (
        pc.split_pattern(tallies["phrases"].combine_chunks(), b"\n")
        .flatten()
        .dictionary_encode()
    )
    (phrase_ids, offsets), (counts, _) = (
        unpack_numbers(tallies[name], np.uint32) for name in ("numbers", "counts")
    )
    totals = np.zeros(len(phrases.dictionary), np.int64)
    np.add.at(totals, phrases.indices.to_numpy(), counts.astype(np.int64))
    is_frequent = totals >= min_count
    is_frequent_entry = is_frequent[phrases.indices.to_numpy()]
    n_frequent = np.diff(lengths_to_offsets(is_frequent_entry)[offsets])
    columns = {
        "phrase": phrases.dictionary.filter(is_frequent),
        "count": totals[is_frequent],
        "block": tallies["block"].to_numpy()[n_frequent > 0],
        "numbers": binary_array(
            phrase_ids[is_frequent_entry],
            lengths_to_offsets(n_frequent[n_frequent > 0]),
        ),
    }
    return {
        name: list_array(values, np.array([0, len(values)]))
        for name, values in columns.items()
    }


def _extend_phrases(block: pa.Table, frequent_ids: pa.Table) -> dict:
    return _merge_join(
        _semi_join(
            _deserialise_block(block["occurrences"][0]),
            unpack_numbers(frequent_ids["numbers"], np.uint32)[0],
        )
    )


def _semi_join(occurrences: pa.RecordBatch, frequent_ids: np.ndarray) -> pa.RecordBatch:
    """Filter occurrences to the phrases in ``frequent_ids``, preserving row order."""
    phrases = occurrences["phrase"]
    id_map = np.full(len(phrases.dictionary), -1, np.int32)
    id_map[frequent_ids] = np.arange(len(frequent_ids))
    new_ids = id_map[phrases.indices.to_numpy()]
    filtered = occurrences.drop_columns("phrase").filter(new_ids >= 0)
    return filtered.append_column(
        "phrase",
        _dictionary_array(new_ids[new_ids >= 0], phrases.dictionary.take(frequent_ids)),
    )


def _merge_join(occurrences: pa.RecordBatch) -> dict:
    """Extend each phrase with the last word of the phrase at the next position in the same segment.

    This is a self-join on a sorted, unique join key, so the right cursor is always one row ahead of the left.
    """
    segment_ids, positions = (
        occurrences[name].to_numpy() for name in ("piece", "position")
    )
    left_indices = np.flatnonzero(
        (segment_ids[:-1] == segment_ids[1:]) & (positions[:-1] + 1 == positions[1:])
    )
    phrases = occurrences["phrase"]
    last_words = pc.list_element(
        pc.split_pattern(phrases.dictionary, b" ", max_splits=1, reverse=True), 1
    )
    next_words = last_words.dictionary_encode().take(
        phrases.indices.take(left_indices + 1)
    )
    return _serialise_block(
        segment_ids[left_indices],
        positions[left_indices],
        phrases.take(left_indices),
        next_words,
    )
