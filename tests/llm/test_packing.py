from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.made_up import make_documents_df, sort_rows, make_text, collect_sorted
from trackspark.llm.packing import (
    PackingOptions,
    assemble_sequences,
    pack_balanced,
    pack_documents,
)
from trackspark.llm.queries import packed_pieces


def test_attention_weight_changes_sequence_assignment():
    lengths = [10, 6, 5, 3]
    by_tokens = pack_balanced(lengths, PackingOptions(capacity=16, attention_weight=0))
    by_attention = pack_balanced(
        lengths, PackingOptions(capacity=16, attention_weight=1)
    )
    assert [sequence for _, _, _, sequence, _ in by_tokens] == [0, 1, 1, 0]
    assert [sequence for _, _, _, sequence, _ in by_attention] == [0, 1, 1, 1]


@settings(deadline=None, database=None)
@given(lengths=st.lists(st.integers(1, 32), max_size=60))
def test_assigns_each_piece_to_lowest_cost_sequence_with_capacity(lengths):
    options = PackingOptions(capacity=32, attention_weight=0.25)
    n_sequences = -(-sum(lengths) // 32)
    used = [0] * n_sequences
    costs = [0.0] * n_sequences
    remaining = list(lengths)
    for item, start, length, sequence, offset in pack_balanced(lengths, options):
        assert (
            remaining[item] == max(remaining) == lengths[item] - start
            and offset == used[sequence]
        )
        if candidates := [
            i for i in range(n_sequences) if used[i] + remaining[item] <= 32
        ]:
            assert (length, sequence) == (
                remaining[item],
                min(candidates, key=costs.__getitem__),
            )
        else:
            assert length == 32 - offset == 32 - min(used)
        remaining[item] -= length
        used[sequence] += length
        costs[sequence] += options.cost(length)
    assert not any(remaining)


def test_documents_can_be_reconstructed_from_sequences(
    spark, vocabulary, tokenizer, scattered
):
    rows = [(None, "no id"), (-1, None), (-2, ""), (-3, make_text(0, 20_000))]
    rows += [(n, make_text(n % 7, 3 * n)) for n in range(60)]
    docs_df = make_documents_df(spark, rows, ["shard", "ids", "start"])
    options = PackingOptions(capacity=128, shard_bytes=40_000)
    pieces_df = pack_documents(docs_df, vocabulary, options)
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(pieces_df, 128, pad_id=-1).collect()
    }
    reconstructed = defaultdict(list)
    for piece in sorted(pieces_df.collect(), key=lambda piece: piece.start):
        ids = sequences[piece.sequence_id].input_ids[
            piece.offset : piece.offset + piece.length
        ]
        assert piece.start == len(
            reconstructed[piece.doc_id]
        ) and piece.ids_crc32 == zlib.crc32(np.array(ids, "<u4"))
        reconstructed[piece.doc_id] += ids
    assert reconstructed == {
        doc_id: [*tokenizer.encode(text or "").ids, 0] for doc_id, text in rows
    }
    n_shards = len({sequence_id >> 32 for sequence_id in sequences})
    assert (
        n_shards > 3
        and sum(row.input_ids.count(-1) for row in sequences.values()) < 128 * n_shards
    )
    assert all(
        sum(row.lengths) + row.input_ids.count(-1) == 128 for row in sequences.values()
    )
    assert collect_sorted(
        pack_documents(docs_df.repartition(3), vocabulary, options)
    ) == collect_sorted(pieces_df)


def test_handles_duplicate_rows_and_empty_input(spark, vocabulary):
    pieces_df = pack_documents(
        make_documents_df(spark, [(1, "one two")] * 2), vocabulary
    )
    assert collect_sorted(pieces_df.select("doc_id", "length", "offset")) == [
        (1, 3, 0),
        (1, 3, 3),
    ]
    assert pack_documents(make_documents_df(spark, []), vocabulary).isEmpty()


def test_heavily_duplicated_row_does_not_skew_shards(spark, vocabulary, tokenizer):
    rows = [
        (None, make_text(0, 10)) if n % 3 == 0 else (n, make_text(n, 10))
        for n in range(3000)
    ]
    docs_df = make_documents_df(spark, rows)
    options = PackingOptions(shard_bytes=20_000)
    pieces = pack_documents(docs_df, vocabulary, options).collect()
    shard_sizes = Counter(piece.sequence_id >> 32 for piece in pieces)
    assert len(shard_sizes) > 10 and max(shard_sizes.values()) < 1.5 * len(
        pieces
    ) / len(shard_sizes)
    n_tokens = len(tokenizer.encode(make_text(0, 10)).ids) + 1
    assert (
        sum(piece.length for piece in pieces if piece.doc_id is None) == 1000 * n_tokens
    )
    assert sort_rows(
        pack_documents(docs_df.repartition(3), vocabulary, options).collect()
    ) == sort_rows(pieces)


def test_empty_input_produces_no_sequences(spark, vocabulary):
    assert assemble_sequences(
        pack_documents(make_documents_df(spark, []), vocabulary)
    ).isEmpty()


def test_sample_table_is_packed_without_gaps(spark, sample_dir):
    pieces = packed_pieces(spark, sample_dir).collect()
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        sequences[piece.sequence_id].append(piece)
    for sequence_pieces in sequences.values():
        *offsets, total = accumulate(
            (piece.length for piece in sequence_pieces), initial=0
        )
        assert offsets == [piece.offset for piece in sequence_pieces] and total <= 1024
    n_tokens = sum({piece.doc_id: piece.doc_tokens for piece in pieces}.values())
    assert (
        sum(piece.length for piece in pieces) == n_tokens > 1024 * (len(sequences) - 1)
    )
