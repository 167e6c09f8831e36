"""Write pages as WARC files, read WARC records, and group records into captures.

Each task streams whole files through PyArrow, using the session's storage settings.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trackspark import filesystem
from trackspark.llm.batches import SLICE_SIZE, iter_bounded_slices, map_batches
from trackspark.llm.expressions import text_or_empty
from trackspark.llm.staging import stage
from trackspark.llm.warc_files import read_file, write_file
from trackspark.llm.warc_records import RECORD_SCHEMA, build_record, payload_digest
from trackspark.operators.joins import join_skewed
from trackspark.operators.rows import keep_first
from trackspark.sources.file_tree import (
    Storage,
    list_files,
    open_storage,
    read_task_count,
)

PAGE_ID_FIELD = "page-id"
PAYLOAD_MEASURES = ("payload_bytes", "payload_digest")
_RESPONSE_TYPES = ("response", "revisit", "resource")
_SAME_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_URI_PUNCTUATION = punctuation.replace("<", "").replace(">", "")
_RECORD_OVERHEAD_BYTES = 1024


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    compression_level: int = 3,
) -> None:
    """Write rows of ``page_id``, ``url`` and ``html`` as ``*.warc.gz`` files to a new directory.

    Each page becomes a response record with its html in UTF-8, plus concurrent request and metadata records. The
    metadata record stores the page id. Every record is a separate gzip member. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the largest id (then url) is stored in full, and the others
    become revisit records that refer to it.

    Null html is written as empty and a null url as ``about:blank``. A null id sorts first and isn't recorded.
    Duplicate rows produce duplicate records with the same record ids. Other columns are ignored, and empty input
    produces no records. A ``_SUCCESS`` marker is written once the output is complete.
    """
    spark = pages.sparkSession
    if filesystem.exists(spark, output_dir):
        raise FileExistsError(f"archives go into a new folder, but {output_dir} exists")
    page = F.struct(
        F.col("page_id").cast("long").alias("page_id"),
        F.col("url").cast("string").alias("url"),
    )
    payload_df = pages.select(
        page.alias("page"), text_or_empty("html").cast("binary").alias("payload")
    )
    payload_df = payload_df.withColumn("sha256", F.sha2("payload", 256))
    originals = (
        payload_df.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("sha256")
        .agg(F.max("page").alias("original"), F.count("*").alias("n_pages"))
    )
    output_df = payload_df.join(
        stage(originals.where("n_pages > 1").drop("n_pages")), "sha256", "left"
    )
    date = captured_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    filesystem.make_folder(spark, output_dir)
    write = partial(
        _write_captures, open_storage(spark, output_dir), date, compression_level
    )
    map_batches(output_df, write, "name string").write.format("noop").mode(
        "append"
    ).save()
    filesystem.touch(spark, f"{output_dir}/_SUCCESS")


def _write_captures(
    storage: Storage, date: str, level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    """Write one file per non-empty partition, named by partition id so that task retries are idempotent."""
    pages = (
        page
        for batch in iter_bounded_slices(batches, "payload")
        for page in batch.to_pylist()
    )
    if first_page := next(pages, None):
        file_name = f"part-{TaskContext.get().partitionId():05d}.warc.gz"
        records = (
            record
            for page in chain([first_page], pages)
            for record in _build_capture_records(date, **page)
        )
        write_file(storage, file_name, records, level)
        yield {"name": [file_name]}


def _build_capture_records(
    date: str, sha256: str, page: dict, payload: bytes, original: dict | None
) -> list[bytes]:
    def make_record_id(role: str, source_page: dict) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr((role, source_page['page_id'], source_page['url'], sha256))).urn}>"

    def make_record(
        record_type: str,
        record_id: str,
        content_type: str,
        extra_headers: dict[str, str],
        block: bytes,
    ) -> bytes:
        common_headers = {
            "WARC-Type": record_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": date,
            "WARC-Target-URI": uri,
        }
        return build_record(
            {**common_headers, **extra_headers, "Content-Type": content_type}, block
        )

    uri = _encode_target_uri(page)
    response_id = make_record_id("answer", page)
    host, _, path = uri.partition("#")[0].partition("://")[2].partition("/")
    request = f"GET /{path} HTTP/1.1\r\nHost: {host}\r\n\r\n".encode()
    http_head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    metadata = (
        b""
        if page["page_id"] is None
        else f"{PAGE_ID_FIELD}: {page['page_id']}\r\n".encode()
    )
    concurrent_to = {"WARC-Concurrent-To": response_id}
    response_type = "response"
    response_headers = {"WARC-Payload-Digest": f"sha1:{payload_digest(payload)}"}
    if original not in (None, page):
        response_type, payload = "revisit", b""
        response_headers |= {
            "WARC-Profile": _SAME_PAYLOAD_PROFILE,
            "WARC-Refers-To": make_record_id("answer", original),
            "WARC-Refers-To-Target-URI": _encode_target_uri(original),
            "WARC-Refers-To-Date": date,
        }
    return [
        make_record(
            "request",
            make_record_id("request", page),
            "application/http; msgtype=request",
            concurrent_to,
            request,
        ),
        make_record(
            response_type,
            response_id,
            "application/http; msgtype=response",
            response_headers,
            http_head.encode() + payload,
        ),
        make_record(
            "metadata",
            make_record_id("metadata", page),
            "application/warc-fields",
            concurrent_to,
            metadata,
        ),
    ]


def _encode_target_uri(page: dict) -> str:
    return quote(page["url"] or "about:blank", safe=_URI_PUNCTUATION)


def read_records(
    spark: SparkSession, input_dir: str, payloads: bool = True
) -> DataFrame:
    """Recursively read a directory's ``*.warc.gz`` and ``*.warc`` files into one ``RECORD_SCHEMA`` row per record.

    ``fields`` holds the HTTP headers, or the lines of a metadata record, with lowercase names. ``payload`` is the raw
    body, or null if ``payloads`` is false; its size and digest are computed either way. ``is_intact`` is false if a
    record is truncated or doesn't match its declared digest. A record without an id gets one derived from its hash.

    Each file is streamed by a single task, regardless of size. A truncated or corrupt gzip member affects only its own
    record: it is reported as a row of type ``damage``, whose ``fields`` give the file name and byte range. The result
    is empty if there are no files.
    """
    files = list_files(spark, input_dir).where(
        F.col("file_path").rlike(r"(?s)\A(?![._])(?!.*/[._]).*\.warc(\.gz)?\z")
    )
    n_tasks = read_task_count(
        spark, *files.agg(F.count("*"), F.zeroifnull(F.sum("size"))).first()
    )
    parse = partial(_parse_files, open_storage(spark, input_dir), payloads)
    return map_batches(files.repartition(n_tasks), parse, RECORD_SCHEMA)


def _parse_files(
    storage: Storage, payloads: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    def to_columns(records: list[dict]) -> dict:
        return {name: [record[name] for record in records] for name in records[0]}

    buffer, buffered_bytes = [], 0
    for file_path in (
        path for batch in batches for path in batch["file_path"].to_pylist()
    ):
        for record in read_file(storage, file_path):
            buffer.append(record if payloads else record | {"payload": None})
            buffered_bytes += record["payload_bytes"] + _RECORD_OVERHEAD_BYTES
            if buffered_bytes >= SLICE_SIZE:
                yield to_columns(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield to_columns(buffer)


def assemble_captures(records: DataFrame) -> DataFrame:
    """Group records into one row per capture: ``capture_id``, ``response``, and ``requests`` and ``metadata`` arrays.

    A capture is a response, revisit or resource record together with its concurrent records, which may be in other
    files. ``WARC-Concurrent-To`` may be set on either record, and metadata may also reference the capture's request.
    A record with no matching response, e.g. after a failed fetch, goes into a capture whose ``response`` is null.
    Records are deduplicated by id, preferring an intact copy. Records of other types, such as ``warcinfo``, are
    dropped.
    """
    columns = StructType.fromDDL(RECORD_SCHEMA).names
    staged = stage(records.select(*columns))
    responses = staged.where(F.col("record_type").isin(*_RESPONSE_TYPES))
    related_records = staged.where(F.col("record_type").isin("request", "metadata"))

    # Link record ids to captures, either directly or through a request. Each request or metadata record then takes
    # the most direct link for its own id or for an id it references.
    join_key = F.explode(F.array_append("concurrent_to", F.col("record_id"))).alias(
        "name"
    )
    fallback_capture_id = F.coalesce(F.get("concurrent_to", 0), F.col("record_id"))
    links = responses.select(
        join_key, F.col("record_id").alias("capture_id"), F.lit(0).alias("detours")
    ).union(
        related_records.where("record_type = 'request'").select(
            "record_id", fallback_capture_id, F.lit(1)
        )
    )
    # Deduplicate the right side of each join on its key so that duplicate records don't fan out.
    link_priority = F.struct("detours", "capture_id")
    best_links = keep_first(links, ["name"], link_priority)
    matches = join_skewed(
        related_records.select("record_id", join_key), best_links, ["name"], "inner"
    ).drop("name")
    best_matches = keep_first(matches, ["record_id"], link_priority)
    linked_records = keep_first(
        related_records, ["record_id"], F.desc("is_intact")
    ).join(best_matches, "record_id", "left")

    def collect_records(record_type: str) -> Column:
        return F.sort_array(
            F.collect_list(
                F.when(F.col("record_type") == record_type, F.struct(*columns))
            )
        )

    related_by_capture = linked_records.groupBy(
        F.coalesce("capture_id", fallback_capture_id).alias("capture_id")
    ).agg(
        collect_records("request").alias("requests"),
        collect_records("metadata").alias("metadata"),
    )
    unique_responses = keep_first(responses, ["record_id"], F.desc("is_intact"))
    return (
        unique_responses.select(
            F.col("record_id").alias("capture_id"), F.struct(*columns).alias("response")
        )
        .join(related_by_capture, "capture_id", "full")
        .withColumns(
            {name: F.coalesce(name, F.array()) for name in ("requests", "metadata")}
        )
    )


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Add an ``original`` column with the ``response`` and ``metadata`` of the capture each revisit refers to.

    The column is null for non-revisits, captures without a response, and revisits whose original is missing. All rows
    are preserved, an existing ``original`` column is replaced, and empty input produces no rows.
    """
    staged = stage(captures.drop("original"))
    originals = staged.where("response.record_type != 'revisit'").select(
        F.col("capture_id").alias("_referred"),
        F.struct("capture_id", "response", "metadata").alias("original"),
    )
    revisits = staged.withColumn("_referred", F.col("response.refers_to")).where(
        "_referred IS NOT NULL"
    )
    resolved = join_skewed(revisits, originals, ["_referred"]).drop("_referred")
    return resolved.unionByName(
        staged.where("response.refers_to IS NULL"), allowMissingColumns=True
    )
