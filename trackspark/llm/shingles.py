"""Build each document's set of word shingles, ordered by ascending document frequency.

The corpus has one shingle per word, too many to shuffle as rows. Instead, documents are partitioned into blocks and
the shingle hash range into buckets. Each block sends each bucket one packed array of its distinct shingles in that
range, and gets their frequencies back in the same order. This avoids skew on both sides: blocks are assigned per row,
and even the most frequent shingle contributes only one entry per block.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from trackspark.llm.batches import (
    binary_array,
    flatten_bytes,
    list_array,
    map_group_pairs,
    map_groups,
    lengths_to_offsets,
    offsets_to_row_indices,
    run_starts,
)
from trackspark.llm.dealing import prepare_salted_texts
from trackspark.llm.expressions import document_key
from trackspark.llm.staging import stage

BLOCK_BYTES = 8 << 20
BITMAP_WORDS = 8
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_SETS_SCHEMA = (
    "doc_id long, doc_order long, doc_hash long, size long, digest binary, typicality double, "
    "shared array<long>, bitmap array<long>"
)


def prefix_length(size: int | Column, threshold: Fraction) -> float | Column:
    """Return the prefix-filter length: a prefix this long must overlap the prefix of any similar set."""
    scaled_max_missing = size * (threshold.denominator - threshold.numerator)
    return (
        scaled_max_missing - scaled_max_missing % threshold.denominator
    ) / threshold.denominator + 1


def build_ordered_shingle_sets(
    docs: DataFrame, n_words: int, threshold: Fraction, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return each row's id and key, with the ``size`` and 128-bit ``digest`` of its set of 64-bit shingle hashes.

    ``shared`` lists the shingles that also occur in another row, rarest first. It is empty if the set's prefix has
    none, since the row then cannot match any other. ``typicality`` is the mean log-scaled document frequency of all
    the row's shingles. Each shared shingle flips one bit of ``bitmap``, so the Hamming distance between two bitmaps is
    a lower bound on the number of shared shingles in which the sets differ.
    """
    texts, n_blocks = prepare_salted_texts(docs, block_bytes)
    n_blocks = max(n_blocks, docs.sparkSession.sparkContext.defaultParallelism)
    block = F.pmod(F.xxhash64("doc_hash", "copy"), F.lit(n_blocks))

    def repartition_and_group(df: DataFrame, key: str) -> GroupedData:
        """Group by ``key``, scaling the partition count with the data to keep each task's sort bounded."""
        return df.repartition(n_blocks, key).groupBy(key)

    blocks = repartition_and_group(
        texts.select("*", *document_key()).withColumn("block", block).drop("copy"),
        "block",
    )
    schema = "bucket long, block long, shingles binary, counts binary"
    requests = map_groups(
        blocks, partial(_build_frequency_requests, n_words, n_blocks), schema
    )
    frequencies = stage(
        map_groups(
            repartition_and_group(requests, "bucket"),
            _count_shingle_frequencies,
            "block long, bucket long, commonness binary",
        )
    )
    shingle_sets = map_group_pairs(
        blocks,
        repartition_and_group(frequencies, "block"),
        partial(_sort_shingles_by_frequency, n_words, threshold),
        _SHINGLE_SETS_SCHEMA,
    )
    return stage(shingle_sets, spent=[frequencies])


def compute_shingle_sets(texts: pa.ChunkedArray, n_words: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes. A text shorter than ``n_words`` is a single shingle."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts.combine_chunks()))
    encoded = tokens.flatten().dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.binary()).to_pylist()
    token_ids = encoded.indices.to_numpy()
    is_word = np.array([bool(token) for token in vocabulary], bool)[token_ids]
    word_hashes = np.array(
        [xxhash.xxh3_64_intdigest(token) for token in vocabulary], np.uint64
    )[token_ids[is_word]]
    offsets = lengths_to_offsets(is_word)[
        lengths_to_offsets(tokens.value_lengths().to_numpy())
    ].tolist()
    window_hashes = _hash_windows(word_hashes, n_words)

    def get_shingle_set(start: int, stop: int) -> np.ndarray:
        if stop - start < n_words:
            return _hash_windows(word_hashes[start:stop], stop - start)
        sorted_hashes = np.sort(window_hashes[start : stop - n_words + 1])
        return sorted_hashes[run_starts(sorted_hashes)]

    return [get_shingle_set(start, stop) for start, stop in pairwise(offsets)]


def _hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    combined = hashes
    for step in range(1, width):
        combined = (
            combined[:-1] ^ combined[:-1] >> np.uint64(31)
        ) * _HASH_MULTIPLIER + hashes[step:]
    return combined


def _build_frequency_requests(n_words: int, n_buckets: int, block: pa.Table) -> dict:
    """Pack a block's distinct shingles and their counts into one request per bucket.

    The high 32 bits of a hash select the bucket, and only the low 32 bits are sent. Shingles with the same bucket and
    low bits are counted together, which can only move them later in the sort order.
    """
    shingles, counts = np.unique(
        np.concatenate(compute_shingle_sets(block["text"], n_words)), return_counts=True
    )
    buckets = (shingles >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)
    offsets = np.append(run_starts(buckets), len(buckets))
    return {
        "bucket": buckets[offsets[:-1]].astype(np.int64),
        "block": np.full(len(offsets) - 1, block["block"][0].as_py()),
        "shingles": binary_array(shingles.astype(np.uint32), offsets),
        "counts": binary_array(counts.astype(np.uint32), offsets),
    }


def _count_shingle_frequencies(requests: pa.Table) -> dict:
    """Compute ``commonness``, each shingle's document frequency log-scaled to fit a byte; 0 means one document."""
    (shingles, offsets), (counts, _) = flatten_bytes(
        requests["shingles"]
    ), flatten_bytes(requests["counts"])
    _, inverse = np.unique(shingles.view(np.uint32), return_inverse=True)
    log_frequencies = np.ceil(
        6 * np.log2(np.bincount(inverse, counts.view(np.uint32)))
    ).astype(np.uint8)
    return {
        "block": requests["block"],
        "bucket": requests["bucket"],
        "commonness": binary_array(
            log_frequencies[inverse], offsets // np.dtype(np.uint32).itemsize
        ),
    }


def _sort_shingles_by_frequency(
    n_words: int, threshold: Fraction, block: pa.Table, frequencies: pa.Table
) -> dict:
    shingle_sets = compute_shingle_sets(block["text"], n_words)
    _, inverse = np.unique(np.concatenate(shingle_sets), return_inverse=True)
    all_log_frequencies = flatten_bytes(frequencies.sort_by("bucket")["commonness"])[0][
        inverse
    ]
    sizes = np.array([len(shingles) for shingles in shingle_sets])

    def get_shared_shingles(shingles: np.ndarray, start: int) -> np.ndarray:
        log_frequencies = all_log_frequencies[start : start + len(shingles)]
        n_unshared = len(shingles) - np.count_nonzero(log_frequencies)
        if n_unshared >= prefix_length(len(shingles), threshold):
            return shingles[:0]
        return shingles[np.argsort(log_frequencies, kind="stable")[n_unshared:]]

    shared_sets = [
        get_shared_shingles(shingles, start)
        for shingles, start in zip(shingle_sets, lengths_to_offsets(sizes).tolist())
    ]
    all_shared = np.concatenate(shared_sets).view(np.int64)
    offsets = lengths_to_offsets([len(shingles) for shingles in shared_sets])
    return {
        **{name: block[name] for name in ("doc_id", "doc_order", "doc_hash")},
        "size": sizes,
        "digest": [
            xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets
        ],
        "typicality": np.diff(
            lengths_to_offsets(all_log_frequencies)[lengths_to_offsets(sizes)]
        )
        / np.maximum(sizes, 1),
        "shared": list_array(all_shared, offsets),
        "bitmap": _build_bitmaps(all_shared, offsets),
    }


def _build_bitmaps(shingles: np.ndarray, offsets: np.ndarray) -> pa.Array:
    words = np.zeros((len(offsets) - 1) * BITMAP_WORDS, np.int64)
    word_index, bit_index = np.divmod(shingles % (64 * BITMAP_WORDS), 64)
    np.bitwise_xor.at(
        words,
        offsets_to_row_indices(offsets) * BITMAP_WORDS + word_index,
        np.int64(1) << bit_index,
    )
    return list_array(words, np.arange(len(offsets)) * BITMAP_WORDS)
