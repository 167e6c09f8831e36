"""Latent semantic analysis (Deerwester et al., 1990): embed texts as unit vectors using a truncated SVD of TF-IDF.

Text quality depends on style as much as on vocabulary, so each word produces three terms: its lowercase form without
surrounding punctuation, its word shape (``Aa,`` for ``Hello,``), and whether the bigram it ends is new to the text.
Terms are hashed into buckets, so the count vectors have a fixed size.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackspark.llm.batches import (
    binary_array,
    iter_bounded_slices,
    flatten_bytes,
    map_batches,
    offsets_to_row_indices,
    run_starts,
)
from trackspark.llm.centroids import blocks
from trackspark.llm.words import hash_strings, split_words

_HASH_BUCKETS = 1 << 18
# Three reserved buckets: new bigrams, repeated bigrams, and a sentinel present in every text for the document count.
_NEW_PAIR, _REPEATED_PAIR, _ANY_TEXT = range(_HASH_BUCKETS, _HASH_BUCKETS + 3)
_PAIR_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Maps each byte to its word-shape character. Punctuation maps to itself.
_BYTE_SHAPE_LOOKUP = np.arange(256, dtype=np.uint8)
_BYTE_SHAPE_LOOKUP[list(string.ascii_uppercase.encode())] = ord("A")
_BYTE_SHAPE_LOOKUP[[*string.ascii_lowercase.encode(), *range(128, 256)]] = ord("a")
_BYTE_SHAPE_LOOKUP[list(string.digits.encode())] = ord("9")

_QUANTISATION_SCALE = 2.0**24
_MIN_VARIANCE = 1e-10


@dataclass(frozen=True)
class TermCounts:
    """A document-term matrix in CSR format, where ``edges`` holds the row offsets into ``terms`` and ``counts``."""

    terms: np.ndarray
    counts: np.ndarray
    edges: np.ndarray


@dataclass(frozen=True)
class TermWeights:
    """A vocabulary and its ``idf`` weights. ``numbers`` maps each hash bucket to its term index, or -1 if excluded."""

    numbers: np.ndarray
    idf: np.ndarray

    @classmethod
    def of_corpus(cls, texts: DataFrame, n_terms: int) -> TermWeights:
        """Build a vocabulary of the ``n_terms`` terms with the highest document frequency in the full corpus."""
        partial_counts = map_batches(
            texts.select("text"), _count_document_frequencies, "slot int, n_texts long"
        )
        doc_freqs = partial_counts.groupBy("slot").agg(
            F.sum("n_texts").alias("n_texts")
        )
        top_doc_freqs = dict(
            doc_freqs.orderBy(F.desc("n_texts"), F.desc("slot")).take(n_terms + 1)
        )
        n_texts = top_doc_freqs.pop(_ANY_TEXT, 0)
        term_indices = np.full(_ANY_TEXT, -1, np.int32)
        term_indices[list(top_doc_freqs)] = np.arange(len(top_doc_freqs))
        return cls(
            term_indices,
            1 + np.log((1 + n_texts) / (1 + np.array(list(top_doc_freqs.values())))),
        )

    def count(self, texts: pa.Array) -> TermCounts:
        """Count the occurrences of each vocabulary term in each full text."""
        rows, buckets, counts = _count_hashed_terms(texts)
        in_vocabulary = self.numbers[buckets] >= 0
        offsets = np.searchsorted(rows[in_vocabulary], np.arange(len(texts) + 1))
        return TermCounts(
            self.numbers[buckets[in_vocabulary]], counts[in_vocabulary], offsets
        )

    def matrices(self, term_counts: TermCounts) -> Iterator[np.ndarray]:
        """Yield L2-normalized TF-IDF vectors (``sqrt(count) * idf``) in dense blocks of bounded size."""
        for rows in blocks(len(term_counts.edges) - 1, len(self.idf)):
            offsets = term_counts.edges[rows.start : rows.stop + 1]
            terms = term_counts.terms[offsets[0] : offsets[-1]]
            counts = term_counts.counts[offsets[0] : offsets[-1]]
            tfidf = np.zeros((len(offsets) - 1, len(self.idf)))
            tfidf[offsets_to_row_indices(offsets), terms] = (
                np.sqrt(counts) * self.idf[terms]
            )
            yield _normalize_rows(tfidf)


@dataclass(frozen=True)
class LatentSpace:
    """An LSA model: term ``weights``, and the TF-IDF matrix's leading right singular vectors as rows of ``axes``."""

    weights: TermWeights
    axes: np.ndarray

    @classmethod
    def fit(
        cls, weights: TermWeights, term_counts: TermCounts, dimension: int
    ) -> LatentSpace:
        gram_matrix = np.zeros((len(weights.idf),) * 2)
        for matrix in weights.matrices(term_counts):
            gram_matrix += matrix.T @ matrix
        eigenvalues, eigenvectors = np.linalg.eigh(gram_matrix)
        return cls(
            weights,
            _normalize_rows(
                eigenvectors.T[eigenvalues > _MIN_VARIANCE][::-1][:dimension]
            ),
        )

    def embed(self, term_counts: TermCounts) -> np.ndarray:
        """Return a unit vector for each text, or a zero vector if the text has no vocabulary terms."""
        projected = (
            matrix @ self.axes.T for matrix in self.weights.matrices(term_counts)
        )
        return _normalize_rows(np.vstack([np.empty((0, len(self.axes))), *projected]))


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row and quantize it to 24 fractional bits.

    Every partial sum in a dot product of two such rows fits in a double, so matrix products are exact in any summation
    order. This keeps a text's cosine similarities and ties identical across blocks and tasks.
    """
    norms = np.sqrt(np.square(vectors).sum(axis=1, keepdims=True))
    return (
        np.rint(vectors * (_QUANTISATION_SCALE / np.where(norms > 0, norms, 1)))
        / _QUANTISATION_SCALE
    )


def _encode_word_shapes(words: pa.Array) -> pa.DictionaryArray:
    data, offsets = flatten_bytes(words)
    shape_bytes = _BYTE_SHAPE_LOOKUP[data]
    is_run_start = np.zeros(len(shape_bytes), bool)
    is_run_start[run_starts(shape_bytes)] = is_run_start[offsets[:-1]] = True
    return binary_array(
        shape_bytes[is_run_start],
        np.searchsorted(np.flatnonzero(is_run_start), offsets),
    ).dictionary_encode()


def _count_hashed_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, hash bucket and count of each distinct (row, bucket) pair, sorted by row and bucket."""
    words = split_words(texts, string.whitespace.encode())
    normalized = pc.utf8_lower(
        pc.ascii_trim(words.spellings.view(pa.string()), string.punctuation)
    )
    shapes = _encode_word_shapes(words.spellings)
    rows = offsets_to_row_indices(words.edges).astype(np.uint64)
    word_hashes = hash_strings(normalized)[words.numbers]
    shape_hashes = ~hash_strings(shapes.dictionary)[shapes.indices.to_numpy()][
        words.numbers
    ]

    is_same_text = rows[1:] == rows[:-1]
    bigrams = np.sort(
        (rows[1:] << 32 | word_hashes[:-1] * _PAIR_MULTIPLIER + word_hashes[1:] >> 32)[
            is_same_text
        ]
    )
    bigram_buckets = np.full(len(bigrams), _REPEATED_PAIR, np.uint64)
    bigram_buckets[run_starts(bigrams)] = _NEW_PAIR

    keys = [
        rows << 32 | word_hashes % _HASH_BUCKETS,
        rows << 32 | shape_hashes % _HASH_BUCKETS,
        bigrams >> 32 << 32 | bigram_buckets,
    ]
    unique_keys, counts = np.unique(
        np.concatenate(keys).view(np.int64), return_counts=True
    )
    return unique_keys >> 32, unique_keys.astype(np.int32), counts


def _count_document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    doc_freqs = np.zeros(_ANY_TEXT + 1, np.int64)
    for batch in iter_bounded_slices(batches, "text"):
        doc_freqs += np.bincount(
            _count_hashed_terms(batch["text"])[1], minlength=len(doc_freqs)
        )
        doc_freqs[_ANY_TEXT] += len(batch)
    yield {"slot": np.flatnonzero(doc_freqs), "n_texts": doc_freqs[doc_freqs > 0]}
