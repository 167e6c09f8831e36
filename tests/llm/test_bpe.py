from __future__ import annotations

import hashlib
import os

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.llm.made_up import make_documents_df, sort_rows, make_text, collect_sorted
from trackspark.llm.batches import list_array
from trackspark.llm.bpe import (
    decode_documents,
    encode_documents,
    bisect_text,
    merge_encoded_leaves,
)
from trackspark.llm.codec import Vocabulary
from trackspark.llm.queries import token_digests

# Fragments whose tokenization depends on the surrounding text.
TEXT_FRAGMENTS = [
    *" \n\t\r \u0085 　\x1c'.=0aé漢😀",
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
    "<|",
    "ing",
    "\x00",
]
edge_case_texts = st.lists(
    st.tuples(st.sampled_from(TEXT_FRAGMENTS), st.sampled_from([1, 1, 1, 2, 3, 90])),
    max_size=120,
).map(lambda runs: "".join(fragment * count for fragment, count in runs))


@settings(deadline=None, max_examples=150, database=None)
@given(texts=st.lists(edge_case_texts | st.text(), min_size=1, max_size=4))
@example(texts=["", "a\n\n", "b", "\n\n<|endoftext|>"])
def test_codec_matches_reference_tokenizer(vocabulary, tokenizer, texts):
    ids = list_array(*vocabulary.codec().encode(pa.array(texts)))
    assert ids.to_pylist() == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert vocabulary.codec().decode(ids).to_pylist() == texts


@settings(deadline=None, max_examples=100, database=None)
@given(text=edge_case_texts, leaf_chars=st.integers(20, 900))
def test_merged_leaves_match_unsplit_encoding(vocabulary, tokenizer, text, leaf_chars):
    codec, text = vocabulary.codec(), text * 3
    ids = merge_encoded_leaves(
        codec, [codec.encode_one(leaf) for leaf in bisect_text(text, leaf_chars)]
    )
    assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_edge_case_rows_round_trip(spark, vocabulary, tokenizer, scattered):
    long_text = make_text(1, 20_000)
    rows = [(1, None), (2, ""), (3, long_text), (3, long_text), (3, long_text[1:])]
    rows += [(None, "b" + "a" * 9001), (4, "<|endoftext|>" * 999)]
    docs_df = make_documents_df(spark, rows, ["ids", "leaf"])
    encoded_df = encode_documents(docs_df, vocabulary, leaf_chars=2000)
    expected = [
        (key, tokenizer.encode(text or "", add_special_tokens=False).ids, text or "")
        for key, text in rows
    ]
    assert collect_sorted(decode_documents(encoded_df, vocabulary)) == sort_rows(
        expected
    )
    assert collect_sorted(
        encode_documents(docs_df, vocabulary, leaf_chars=777, decode=True)
    ) == sort_rows(expected)
    assert decode_documents(
        encode_documents(make_documents_df(spark, []), vocabulary), vocabulary
    ).isEmpty()


def test_partial_character_decoding_matches_reference_tokenizer(vocabulary, tokenizer):
    ids = tokenizer.encode("漢😀").ids
    truncated_ids = [ids[:-1], ids[1:], []]
    assert vocabulary.codec().decode(
        pa.array(truncated_ids)
    ).to_pylist() == tokenizer.decode_batch(truncated_ids)


def test_rejects_lossy_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load(
            spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_sample_table_digests(spark, sample_dir, tokenizer):
    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    rows = spark.read.parquet(f"{sample_dir}/documents.parquet").collect()
    encodings = tokenizer.encode_batch(
        [row.text for row in rows], add_special_tokens=False
    )
    assert collect_sorted(token_digests(spark, sample_dir)) == sort_rows(
        (
            row.doc_id,
            len(encoding),
            digest(",".join(map(str, encoding.ids))),
            digest(row.text),
        )
        for row, encoding in zip(rows, encodings)
    )
