"""Tests for WARC reading and writing. All pages and archives are synthetic; some are deliberately corrupted."""

from __future__ import annotations

import gzip
import hashlib
import zlib
from base64 import b32encode
from datetime import datetime, timezone

from pyspark.sql import functions as F

from tests.llm.made_up import sort_rows, make_text, collect_sorted
from trackspark.llm.queries import archived_pages
from trackspark.llm.warc import assemble_captures, read_records, write_archives
from trackspark.llm.warc_records import build_record, parse_records
from trackspark.sources.tables import create_small_table

PAGE_SCHEMA = "page_id long, url string, html string"
NOON = datetime(2024, 3, 5, 12, tzinfo=timezone.utc)


def record(
    record_type: str,
    record_id: str,
    concurrent_to: str | None = None,
    block: bytes = b"",
) -> bytes:
    link_header = {"WARC-Concurrent-To": f"<{concurrent_to}>"} if concurrent_to else {}
    return build_record(
        {"WARC-Type": record_type, "WARC-Record-ID": f"<{record_id}>", **link_header},
        block,
    )


def test_pages_round_trip(spark, tmp_path, scattered):
    nested_warc = record("response", "inner", block=b"\0").decode() + "WARC/1."
    large_text = make_text(1, 200_000)
    pages = {
        (1, "http://a.example/x", "é"): 9,
        (9, "http://a.example/ y\r\nWARC-Type: request", "é"): None,
        (None, "http://b.example", "é"): 9,
        (2, None, None): 3,
        (3, "", ""): None,
        (4, "http://c.example", nested_warc): None,
        (5, "http://c.example", large_text): None,
    }
    pages_df = create_small_table(spark, [*pages, (3, "", "")], PAGE_SCHEMA).withColumn(
        "payload", F.lit("other")
    )
    pages_df.repartition(3).write.parquet(str(tmp_path / "pages.parquet"))

    def make_expected_row(
        page_id: int | None, html: str | None, original_id: int | None
    ) -> tuple:
        payload = (html or "").encode()
        digest = b32encode(hashlib.sha1(payload).digest()).decode()
        return (
            page_id,
            len(payload),
            digest,
            "revisit" if original_id else "response",
            original_id,
            1,
        )

    result_df = archived_pages(spark, str(tmp_path)).drop("target_uri")
    assert collect_sorted(result_df) == sort_rows(
        make_expected_row(page_id, html, original_id)
        for (page_id, _, html), original_id in pages.items()
    )


def test_writes_one_gzip_member_per_record(spark, tmp_path):
    pages = [
        (page_id, "http://a.example/?q#top", html)
        for page_id, html in enumerate(["a", "a", "ab", "ab"])
    ]
    write_archives(
        create_small_table(spark, pages, PAGE_SCHEMA),
        str(tmp_path / "out"),
        NOON,
        min_revisit_bytes=2,
    )
    record_types = []
    for path in (tmp_path / "out").glob("*.warc.gz"):
        remaining = path.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            raw_record = decompressor.decompress(remaining)
            remaining = decompressor.unused_data
            assert (
                decompressor.eof
                and raw_record.startswith(b"WARC/1.1\r\n")
                and raw_record.endswith(b"\r\n\r\n")
            )
            [parsed] = parse_records([raw_record])
            assert parsed["is_intact"] and parsed["date"] == "2024-03-05T12:00:00Z"
            record_types.append(parsed["record_type"])
    assert sorted(record_types) == ["metadata"] * 4 + ["request"] * 4 + [
        "response"
    ] * 3 + ["revisit"]


def test_captures_are_assembled_across_files_and_link_directions(
    spark, tmp_path, scattered
):
    uncompressed_records = [
        record("warcinfo", "info"),
        record("response", "a"),
        b"noise\r\n\r\nWARC/1.0\r\nNo: length\r\n\r\n",
        record("response", "b", "ask-b"),
        record("request", "ask-nobody"),
        record("metadata", "on-a", "a"),
        record("response", "cut", block=b"0123456789")[:-8],
    ]
    gzip_records = [
        record("request", "ask-a", "a"),
        record("request", "ask-b"),
        record("metadata", "on-a", "a"),
        record("metadata", "on-ask-a", "ask-a"),
        record("metadata", "on-ask-b", "ask-b"),
        record("metadata", "on-failure", "ask-nobody"),
    ]
    (tmp_path / "deep").mkdir()
    (tmp_path / "one.warc").write_bytes(b"".join(uncompressed_records))
    (tmp_path / "deep/two.warc.gz").write_bytes(
        b"".join(map(gzip.compress, gzip_records))
    )
    captures_df = assemble_captures(
        read_records(spark, str(tmp_path)).withColumn("capture_id", F.lit("other"))
    )
    assert collect_sorted(
        captures_df.select(
            "capture_id",
            "response.is_intact",
            "requests.record_id",
            "metadata.record_id",
        )
    ) == [
        ("<a>", True, ["<ask-a>"], ["<on-a>", "<on-ask-a>"]),
        ("<ask-nobody>", None, ["<ask-nobody>"], ["<on-failure>"]),
        ("<b>", True, ["<ask-b>"], ["<on-ask-b>"]),
        ("<cut>", False, [], []),
    ]


def test_deduplicates_captures_and_prefers_intact_records(spark, tmp_path, scattered):
    metadata = record("metadata", "on-a", "ask-a", block=b"0123456789")
    (tmp_path / "cut.warc").write_bytes(metadata[:-8])
    (tmp_path / "many.warc").write_bytes(
        (record("request", "ask-a", "a") + record("response", "a") + metadata) * 10_000
    )
    captures_df = assemble_captures(read_records(spark, str(tmp_path)))
    assert collect_sorted(
        captures_df.select("capture_id", "requests.record_id", "metadata.is_intact")
    ) == [("<a>", ["<ask-a>"], [True])]


def test_parser_ignores_chunk_boundaries_and_verifies_digests():
    headers = {
        "Content-Type": "application/http",
        "WARC-Payload-Digest": "sha1:" + "A" * 32,
    }
    data = record("resource", "a", block=record("resource", "b"))
    data += build_record(headers, b"HTTP/1.0 404\nA: b\n c\n\nbody")
    outer, bad_digest = parse_records(data[i : i + 1] for i in range(len(data)))
    assert [outer, bad_digest] == list(parse_records([data]))
    assert outer["payload"] == record("resource", "b")
    assert (bad_digest["fields"], bad_digest["payload"], bad_digest["is_intact"]) == (
        [("a", "b c")],
        b"body",
        False,
    )


def test_truncated_or_corrupt_gzip_member_does_not_affect_other_records(
    spark, tmp_path
):
    valid_records = [
        record("response", str(i), block=make_text(i, 9000).encode()) for i in range(6)
    ]
    first, second, third, fourth = (
        gzip.compress(raw_record, mtime=0) for raw_record in valid_records[:4]
    )
    corrupt = second[:10] + b"\xff" * 50 + second[60:]
    (tmp_path / "damaged.warc.gz").write_bytes(
        first + corrupt + third + fourth[: len(fourth) // 2]
    )
    (tmp_path / "one member.warc.gz").write_bytes(
        gzip.compress(b"".join(valid_records[4:]))
    )
    (tmp_path / "empty.warc.gz").write_bytes(b"")
    records_df = read_records(spark, str(tmp_path))
    responses = collect_sorted(
        records_df.where("record_type = 'response'").select("record_id", "is_intact")
    )
    assert responses == [
        ("<0>", True),
        ("<2>", True),
        ("<3>", False),
        ("<4>", True),
        ("<5>", True),
    ]
    corrupt_spans = [
        dict(row.fields)
        for row in records_df.where(
            "record_type = 'damage' AND NOT is_intact"
        ).collect()
    ]
    assert sorted(int(span["start"]) for span in corrupt_spans) == [
        len(first),
        len(first + corrupt + third),
    ]


def test_sample_pages_with_duplicates_match_brute_force(spark, sample_dir, tmp_path):
    pages_df = spark.read.parquet(f"{sample_dir}/pages.parquet")
    pages_df = pages_df.union(
        pages_df.where("page_id % 3 = 0").withColumn(
            "page_id", F.expr("1000000 - page_id")
        )
    )
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))
    payloads = {row.page_id: (row.html or "").encode() for row in pages_df.collect()}
    canonical_ids = {payloads[page_id]: page_id for page_id in sorted(payloads)}
    assert collect_sorted(
        archived_pages(spark, str(tmp_path)).drop("target_uri", "n_requests")
    ) == sort_rows(
        (page_id, len(payload), b32encode(hashlib.sha1(payload).digest()).decode())
        + (
            ("response", None)
            if canonical_ids[payload] == page_id
            else ("revisit", canonical_ids[payload])
        )
        for page_id, payload in payloads.items()
    )


def test_handles_empty_pages_table(spark, tmp_path):
    create_small_table(spark, [], PAGE_SCHEMA).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    assert archived_pages(spark, str(tmp_path)).isEmpty()
