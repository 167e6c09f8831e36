"""Pack documents into full training sequences with balanced compute cost.

With attention restricted to each piece, a sequence costs the sum of ``n + attention_weight * n²`` over its pieces.
Pieces are assigned longest first to the lowest-cost sequence with enough capacity. A piece that fits in no sequence is
split to fill the largest gap, which minimises the number of sequences.

Pieces are hash-partitioned by content into shards of bounded size, and each shard is packed by one task. No source,
long document or duplicate row can skew a shard, and the result is independent of the input partitioning.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackspark.llm.batches import (
    binary_array,
    flatten_bytes,
    list_array,
    map_groups,
    map_slices,
    lengths_to_offsets,
    concat_ranges,
)
from trackspark.llm.codec import Vocabulary
from trackspark.llm.dealing import prepare_salted_texts

_ID_TYPE = np.dtype("<u4")
_CHUNKS_SCHEMA = "doc_id long, copy long, doc_tokens long, start long, ids binary"
_PIECES_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


@dataclass(frozen=True)
class PackingOptions:
    """Configuration for sequence packing.

    Attributes:
        capacity: Maximum number of tokens per sequence.
        end_id: End-of-document token id, appended to every document.
        attention_weight: Attention cost of one token pair, relative to the cost of one token in the other
            layers. Approximately ``1 / (6 * d)`` for a transformer with hidden size ``d``.
        shard_bytes: Approximate bytes of text per task. Total padding per shard is less than ``capacity`` tokens.
    """

    capacity: int = 1024
    end_id: int = 0
    attention_weight: float = 1 / (6 * 768)
    shard_bytes: int = 16 << 20

    def cost(self, length: int) -> float:
        return length + self.attention_weight * length * length


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary, options: PackingOptions = PackingOptions()
) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece. Every token belongs to exactly one piece.

    A piece covers ``length`` of its document's ``doc_tokens`` tokens, beginning at ``start``. ``ids`` stores them as
    little-endian unsigned 32-bit integers, with checksum ``ids_crc32``. The piece is located at ``offset`` in sequence
    ``sequence_id``; sequence ids are not consecutive.

    A null or empty text produces only the end token. Every row is packed, including duplicates and rows with a null
    id, and pieces of equal length are placed in id order. Other columns are ignored, and empty input returns
    no rows.
    """
    if options.capacity < 1:
        raise ValueError("capacity must be positive")
    texts, n_shards = prepare_salted_texts(docs, options.shard_bytes)
    shuffle_dtype = np.min_scalar_type(max(vocabulary.size - 1, options.end_id))
    chunks = map_slices(
        texts,
        partial(_tokenize_and_chunk, vocabulary, options, shuffle_dtype),
        _CHUNKS_SCHEMA,
        "text",
    )
    shard = F.pmod(F.xxhash64("doc_id", "copy", "start", "ids"), F.lit(n_shards))
    shards = chunks.withColumn("shard", shard).drop("copy").groupBy("shard")
    pieces = map_groups(
        shards, partial(_pack_shard, options, shuffle_dtype), _PIECES_SCHEMA
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = PackingOptions.capacity, pad_id: int = 0
) -> DataFrame:
    """Return each sequence's ``input_ids``, padded to ``capacity``, and the ordered ``lengths`` of its pieces.

    ``pieces`` must be the output of :func:`pack_documents` for the same capacity, with each piece appearing once. Its
    ``ids`` are never null, regardless of the documents. Other columns are ignored, and empty input returns no rows.
    """

    def pad_batch(batch: pa.RecordBatch) -> dict:
        data, offsets = flatten_bytes(batch["ids"])
        ids = np.full(len(batch) * capacity, pad_id, np.int32)
        row_offsets = np.arange(len(batch) + 1) * capacity
        ids[concat_ranges(row_offsets[:-1], np.diff(offsets) // _ID_TYPE.itemsize)] = (
            data.view(_ID_TYPE)
        )
        return {
            "sequence_id": batch["sequence_id"],
            "input_ids": list_array(ids, row_offsets),
            "lengths": batch["lengths"],
        }

    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "ids"))
    ).alias("pieces")
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    ).alias("ids")
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces)
    sequences = sequences.select(
        "sequence_id", concatenated_ids, F.col("pieces.length").alias("lengths")
    )
    return map_slices(
        sequences,
        pad_batch,
        "sequence_id long, input_ids array<int>, lengths array<int>",
        "ids",
    )


def _tokenize_and_chunk(
    vocabulary: Vocabulary,
    options: PackingOptions,
    id_type: np.dtype,
    batch: pa.RecordBatch,
) -> dict:
    """Tokenize documents and split those that exceed the sequence capacity into chunks."""
    ids, offsets = vocabulary.codec().encode(batch["text"])
    doc_tokens = np.diff(offsets) + 1
    n_chunks = -(-doc_tokens // options.capacity)
    rows = np.repeat(np.arange(len(batch)), n_chunks)
    starts = concat_ranges(0, n_chunks) * options.capacity
    lengths = np.minimum(doc_tokens[rows] - starts, options.capacity)
    return {
        "doc_id": batch["doc_id"].take(rows),
        "copy": batch["copy"].take(rows),
        "doc_tokens": doc_tokens[rows],
        "start": starts,
        "ids": binary_array(
            np.insert(ids.astype(id_type), offsets[1:], options.end_id),
            lengths_to_offsets(lengths),
        ),
    }


def _pack_shard(options: PackingOptions, id_type: np.dtype, chunks: pa.Table) -> dict:
    chunks = chunks.sort_by(
        [(name, "ascending") for name in ("doc_id", "start", "doc_tokens", "ids")]
    )
    data, offsets = flatten_bytes(chunks["ids"])
    placements = pack_balanced((np.diff(offsets) // id_type.itemsize).tolist(), options)
    rows, chunk_offsets, lengths, sequences, sequence_offsets = np.array(
        sorted(placements)
    ).T
    return {
        "doc_id": chunks["doc_id"].take(rows),
        "start": chunks["start"].to_numpy()[rows] + chunk_offsets,
        "length": lengths,
        "ids": binary_array(
            data.view(id_type).astype(_ID_TYPE), lengths_to_offsets(lengths)
        ),
        "doc_tokens": chunks["doc_tokens"].take(rows),
        "sequence_id": (chunks["shard"][0].as_py() << 32) + sequences,
        "offset": sequence_offsets,
    }


def pack_balanced(
    lengths: Sequence[int], options: PackingOptions
) -> list[tuple[int, int, int, int, int]]:
    """Bin-pack items of the given lengths, returning (item, item offset, length, sequence, sequence offset) tuples."""
    pending = [(-length, item, 0) for item, length in enumerate(lengths)]
    heapq.heapify(pending)
    # Items are processed longest first, so a sequence stays in `deferred` until the first item that fits it.
    deferred = [
        (0, 0.0, sequence) for sequence in range(-(-sum(lengths) // options.capacity))
    ]
    candidates, placements = [], []
    while pending:
        neg_length, item, item_offset = heapq.heappop(pending)
        length = -neg_length
        while deferred and deferred[0][0] + length <= options.capacity:
            used, cost, sequence = heapq.heappop(deferred)
            heapq.heappush(candidates, (cost, sequence, used))
        if candidates:
            cost, sequence, used = heapq.heappop(candidates)
        else:
            used, cost, sequence = heapq.heappop(deferred)
            free_capacity = options.capacity - used
            heapq.heappush(
                pending, (free_capacity - length, item, item_offset + free_capacity)
            )
            length = free_capacity
        placements.append((item, item_offset, length, sequence, used))
        heapq.heappush(deferred, (used + length, cost + options.cost(length), sequence))
    return placements
