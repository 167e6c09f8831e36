"""An inverted index whose posting lists are sharded by document to keep row sizes bounded."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackspark.llm.batches import (
    binary_array,
    iter_bounded_slices,
    map_batches,
    map_slices,
    offsets_to_row_indices,
    run_starts,
)
from trackspark.llm.expressions import select_texts
from trackspark.llm.staging import stage
from trackspark.llm.words import TokenizedTexts, hash_strings, split_words

SHARD_BYTES = 8 << 20

# Every non-alphanumeric ASCII character is a term separator.
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_FILTER_SLOTS = 1 << 22
_POSTINGS_SCHEMA = "shard long, term binary, n_docs long, n_uses long, docs binary, counts binary, doc_ids array<long>"


@dataclass(frozen=True)
class TermIndex:
    """A materialized inverted index that identifies each document by its position within its shard.

    Attributes:
        postings: One row per ``shard`` and ``term``: document frequency ``n_docs``, and packed ``docs`` and ``counts``.
        shards: One row per ``shard``: ``doc_ids`` in ascending order, and packed document lengths in ``counts``.
        n_shards: The number of shards.
        n_documents: The number of documents with at least one term.
        n_uses: The total number of term occurrences.
    """

    postings: DataFrame
    shards: DataFrame
    n_shards: int
    n_documents: int
    n_uses: int


def extract_terms(texts: DataFrame, key_col: str) -> DataFrame:
    """Tokenize ``text`` into distinct pairs of ``key_col`` (a long) and ``term``, with each term's hash ``slot``."""

    def extract_batch_terms(batch: pa.RecordBatch) -> dict:
        terms = _split_terms(batch["text"])
        term_ids, rows, _ = _count_pairs(
            terms.numbers, offsets_to_row_indices(terms.edges)
        )
        slots = _hash_to_slots(terms.spellings)[term_ids]
        return {
            key_col: batch[key_col].take(rows),
            "term": terms.spellings.take(term_ids),
            "slot": slots,
        }

    return map_slices(
        texts.select(key_col, "text"),
        extract_batch_terms,
        f"{key_col} long, term binary, slot int",
        "text",
    ).distinct()


def build_term_index(
    docs: DataFrame, wanted: DataFrame | None = None, shard_bytes: int = SHARD_BYTES
) -> TermIndex:
    """Build an inverted index over the full ``text`` of each document.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.

    If ``wanted`` (a result of :func:`extract_terms`) is given, posting lists for most other terms are skipped. Its
    terms are broadcast as a fixed-size bitmap of hash slots, so the false positive rate grows with their number.

    Every row is a document, even if its id is null or duplicated. Null text has no terms. Other columns are ignored.
    """
    term_filter = np.full(_FILTER_SLOTS, wanted is None)
    if wanted is not None:
        term_filter[wanted.select("slot").distinct().toArrow()["slot"].to_numpy()] = (
            True
        )
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(
        np.packbits(term_filter)
    )
    index_df = stage(
        map_batches(
            select_texts(docs),
            partial(_index_shards, broadcast_filter, shard_bytes),
            _POSTINGS_SCHEMA,
        )
    )
    shards = index_df.where("term IS NULL")
    totals = shards.agg(
        F.count("*"), *(F.zeroifnull(F.sum(name)) for name in ("n_docs", "n_uses"))
    ).first()
    postings = index_df.where("term IS NOT NULL").select(
        "shard", "term", "n_docs", "docs", "counts"
    )
    return TermIndex(postings, shards.select("shard", "doc_ids", "counts"), *totals)


def _split_terms(texts: pa.Array) -> TokenizedTexts:
    return split_words(pc.ascii_lower(texts), _SEPARATORS)


def _hash_to_slots(terms: pa.Array) -> np.ndarray:
    return (hash_strings(terms) % np.uint64(_FILTER_SLOTS)).astype(np.int32)


def _count_pairs(
    term_ids: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (term id, row index) pairs and their counts, sorted by term id and then row."""
    pairs, counts = np.unique(
        term_ids.astype(np.int64) << 32 | rows, return_counts=True
    )
    return pairs >> 32, pairs.astype(np.uint32), counts.astype(np.uint32)


def _index_shards(
    wanted: Broadcast, shard_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    """For each shard, yield one document metadata row with a null term, then one postings row per term."""
    term_filter = np.unpackbits(wanted.value).view(bool)
    first_shard = TaskContext.get().partitionId() << 32
    for shard, unsorted_texts in enumerate(
        iter_bounded_slices(batches, "text", shard_bytes), first_shard
    ):
        texts = unsorted_texts.sort_by("doc_id")
        terms = _split_terms(texts["text"])
        doc_lengths = np.diff(terms.edges).astype(np.uint32)
        yield {
            "shard": [shard],
            "term": [None],
            "n_docs": [np.count_nonzero(doc_lengths)],
            "n_uses": [len(terms.numbers)],
            "docs": [None],
            "counts": [doc_lengths.tobytes()],
            "doc_ids": [texts["doc_id"]],
        }
        passes_filter = term_filter[_hash_to_slots(terms.spellings)][terms.numbers]
        term_ids, doc_indices, counts = _count_pairs(
            terms.numbers[passes_filter],
            offsets_to_row_indices(terms.edges)[passes_filter],
        )
        starts = run_starts(term_ids)
        offsets = np.append(starts, len(term_ids))
        yield {
            "shard": np.full(len(starts), shard),
            "term": terms.spellings.take(term_ids[starts]),
            "n_docs": np.diff(offsets),
            "n_uses": pa.nulls(len(starts)),
            "docs": binary_array(doc_indices, offsets),
            "counts": binary_array(counts, offsets),
            "doc_ids": pa.nulls(len(starts)),
        }
