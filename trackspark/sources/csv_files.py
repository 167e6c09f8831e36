"""Read CSV files as *splits*: rows that each hold a bounded range of one file's records, plus that file's metadata.

A split has these columns in addition to those passed through from the file listing:

* ``records``: the raw records, and ``records_before``: how many precede them in the file, including the header.
* ``header``: the file's column names; null if the header is missing or malformed.
* ``defect``: null for a valid file, otherwise ``unreadable``, ``bad_encoding``, ``empty`` or ``malformed``.

A small file is a single split and is read once. A large file is split at record boundaries, so that tasks can read it
in parallel even though its quoted fields may contain line breaks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackspark.functions import csv_text
from trackspark.scratch import checkpoint
from trackspark.sources.file_tree import read_ranges, read_task_count

PIECE_BYTES_SETTING = "spark.trackspark.csvPieceBytes"
DEFAULT_PIECE_BYTES = 8 << 20

_DIAGNOSTIC_COLUMNS = (
    "header_record",
    "unreadable",
    "bad_encoding",
    "open_quote",
    "most_fields",
)


def read_splits(files: DataFrame, root: str) -> DataFrame:
    """Read the listed files as splits. ``files`` must have ``file_path``, relative to ``root``, and ``size``."""
    spark = files.sparkSession
    split_bytes = int(spark.conf.get(PIECE_BYTES_SETTING, str(DEFAULT_PIECE_BYTES)))
    n_files, n_bytes, max_size = files.selectExpr(
        "count(*)", "zeroifnull(sum(size))", "zeroifnull(max(size))"
    ).first()
    n_tasks = read_task_count(spark, n_files, n_bytes)
    is_small = F.col("size") <= split_bytes
    small_file_ranges = files.where(is_small).selectExpr(
        "*", "0L AS start", "size AS end"
    )
    splits = whole_file_splits(read_ranges(small_file_ranges, root, n_tasks))
    if max_size > split_bytes:
        splits = splits.unionByName(
            _read_large_file_splits(files.where(~is_small), root, split_bytes, n_tasks)
        )
    return splits.drop("size", "start", "end")


def whole_file_splits(files: DataFrame) -> DataFrame:
    """Build one split per row, where each row holds a whole file as binary ``content``."""
    texts = files.withColumn("content", csv_text.strip_bom(F.col("content")))
    return _classify_defects(
        _with_diagnostics(_with_records(texts)).withColumn(
            "records_before", F.lit(0).cast("long")
        )
    )


def explode_records(splits: DataFrame, is_usable: Column) -> DataFrame:
    """Explode the usable splits to one row per ``record``, with its ``fields`` and ``record_no`` (0 for the header).

    Every other split produces a single row in which these three columns are null.
    """
    exploded = splits.select(
        "*",
        F.posexplode_outer(F.when(is_usable, F.col("records"))).alias(
            "offset", "record"
        ),
    )
    columns = {
        "record_no": F.col("records_before") + F.col("offset"),
        "fields": csv_text.split_fields(F.col("record")),
    }
    return exploded.withColumns(columns).drop("records", "records_before", "offset")


def _with_records(texts: DataFrame) -> DataFrame:
    return texts.withColumn("records", csv_text.split_records(F.col("content"))).drop(
        "content"
    )


def _with_diagnostics(splits: DataFrame) -> DataFrame:
    records = F.col("records")
    return splits.withColumns(
        {
            "header_record": F.get(records, 0),
            "unreadable": records.isNull(),
            "bad_encoding": ~F.forall(records, F.is_valid_utf8),
            "open_quote": csv_text.has_unclosed_quote(
                F.try_element_at(records, F.lit(-1))
            ),
            "most_fields": F.array_max(F.transform(records, csv_text.field_count)),
        }
    )


def _classify_defects(splits: DataFrame) -> DataFrame:
    header = F.col("header_record")
    defect = (
        F.when(F.col("unreadable"), "unreadable")
        .when(F.col("bad_encoding"), "bad_encoding")
        .when(header.isNull(), "empty")
        .when(
            F.col("open_quote") | (F.col("most_fields") > csv_text.field_count(header)),
            "malformed",
        )
    )
    column_names = F.when(
        F.is_valid_utf8(header) & ~csv_text.has_unclosed_quote(header),
        csv_text.split_fields(header),
    )
    return splits.withColumns({"header": column_names, "defect": defect}).drop(
        *_DIAGNOSTIC_COLUMNS
    )


def _read_text(
    ranges: DataFrame, root: str, n_tasks: int, align_to_lines: bool = False
) -> DataFrame:
    content = F.col("content")
    text = F.when(F.col("start") == 0, csv_text.strip_bom(content)).otherwise(content)
    return read_ranges(ranges, root, n_tasks, align_to_lines).withColumn(
        "content", text
    )


def _read_large_file_splits(
    files: DataFrame, root: str, split_bytes: int, n_tasks: int
) -> DataFrame:
    """Validate the splits, aggregate the diagnostics per file, then re-read the splits to avoid shuffling content."""
    ranges = _record_ranges(files, root, split_bytes, n_tasks)
    inspected = _with_diagnostics(_with_records(_read_text(ranges, root, n_tasks)))
    running_window = Window.partitionBy("file_path").orderBy("start")
    file_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    file_stats = {
        name: F.max(name).over(file_window) for name in _DIAGNOSTIC_COLUMNS
    } | {
        "header_record": F.first("header_record", ignorenulls=True).over(file_window),
        "records_before": F.sum("n_records").over(running_window) - F.col("n_records"),
    }
    diagnostics = checkpoint(
        inspected.withColumn("n_records", F.array_size("records")).drop("records")
    )
    return _with_records(
        _read_text(
            _classify_defects(diagnostics.withColumns(file_stats).drop("n_records")),
            root,
            n_tasks,
        )
    )


def _record_ranges(
    files: DataFrame, root: str, split_bytes: int, n_tasks: int
) -> DataFrame:
    """Compute byte ranges of about ``split_bytes`` that are aligned to record boundaries.

    A chunk of lines may or may not start inside a quoted field, so its final quote state is computed for both cases. If
    they agree, the state after the chunk is known. Otherwise the chunk either preserves or flips its incoming state.
    """
    lines = F.col("content")
    chunks = files.withColumn(
        "start", F.explode(F.expr(f"sequence(0L, size - 1, {split_bytes}L)"))
    )
    chunks = _read_text(
        chunks.withColumn("end", F.least(F.col("start") + split_bytes, "size")),
        root,
        n_tasks,
        True,
    )
    chunks = chunks.where("content IS NULL OR length(content) > 0").select(
        *files.columns,
        "start",
        csv_text.ends_in_quotes(lines, False).cast("int").alias("from_outside"),
        csv_text.ends_in_quotes(lines, True).cast("int").alias("from_inside"),
        csv_text.next_record_offset(lines).alias("rest"),
    )
    running_window = Window.partitionBy("file_path").orderBy("start")
    flips = F.count_if(F.col("from_outside") > F.col("from_inside")).over(
        running_window
    )
    known_parity = F.when(
        F.col("from_outside") == F.col("from_inside"),
        F.col("from_outside") + F.col("flips"),
    )
    ends_inside = (
        F.zeroifnull(F.last(known_parity, ignorenulls=True).over(running_window))
        + F.col("flips")
    ) % 2 == 1
    record_start = F.when(
        F.col("starts_inside"), F.col("start") + F.col("rest")
    ).otherwise(F.col("start"))
    return (
        chunks.withColumn("flips", flips)
        .withColumn("ends_inside", ends_inside)
        .withColumn("starts_inside", F.lag("ends_inside").over(running_window))
        .select(*files.columns, record_start.alias("start"))
        .where("start IS NOT NULL")
        .withColumn("end", F.coalesce(F.lead("start").over(running_window), "size"))
    )
