"""A strict reader for CSV exports of order lines that parallelizes within each file.

An export is a header followed by records of 21 comma-separated fields, ending in LF or CRLF. A
field fully enclosed in double quotes may contain commas, line breaks and doubled quotes; no other
field may contain a quote. A malformed export is rejected in its entirety.

Spark's CSV source can't be used directly: in multiline mode it reads each file in a single task,
and it silently repairs malformed quoting. Instead, files are scanned as text in ordinary splits,
quote parity identifies continuation lines, and ``from_csv`` parses the validated records.

An export is either one file or a directory ``export=<name>`` of chunks stored as
``piece=<number>/<any file>``. Spark skips empty files and paths with names starting with ``_`` or
``.``; ``find_skipped_files`` reports those as rejected.
"""

import re
from dataclasses import dataclass
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    base64,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    decode,
    expr,
    from_csv,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    row_number,
    sort_array,
    struct,
    substring_index,
    translate,
    unbase64,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from tallyhouse.schema import RAW_TYPES, to_ddl
from tallyhouse.session import run_concurrently
from tallyhouse.sources.files import walk
from tallyhouse.sources.scratch import Scratch

# Reasons for rejecting an export, highest priority first.
REFUSAL_REASONS = ["bad_encoding", "stray_quote", "unclosed_quote", "wrong_field_count"]

QUOTED_FIELD = r'"(?:[^"]++|"")*+"'
FIELD = rf'(?:{QUOTED_FIELD}|[^",]*+)'
WELL_QUOTED = rf"^{FIELD}(?:,{FIELD})*+\z"
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# File and directory names that Spark's file sources ignore.
HIDDEN_NAME = r"^_[^=]*$|^\.|\._COPYING_$"

SPLIT = ["path", "split_start"]
LINES_PER_PIECE = 50_000
PIECE_PATH = r"^(.*/export=([^/]+))/piece=(-?\d+)/[^/]+$"


@dataclass(frozen=True)
class ParsedExports:
    """Parsed records and per-file validation results for a set of exports.

    ``records`` has ``file_name`` and the 21 string columns, for accepted exports. ``files`` has
    ``file_name``, ``accepted``, ``reason`` and ``landed_rows``, for all exports.
    """

    records: DataFrame
    files: DataFrame


def write_exports(
    lines: DataFrame, folder: str, lines_per_piece: int = LINES_PER_PIECE
) -> None:
    """Write rows of ``file_name``, ``line_no`` and ``line_text`` as exports in a new directory.

    Each export is written in chunks so that a large one doesn't pass through a single task.
    """
    chunk_no = expr(f"line_no div {lines_per_piece}")
    chunked_df = lines.withColumns(
        {"export": _encode_folder_name(col("file_name")), "piece": chunk_no}
    )

    # Readers strip a byte order mark at the start of a file, so double any that is part of the data.
    text = col("line_text")
    is_chunk_start = (
        row_number().over(Window.partitionBy("export", "piece").orderBy("line_no")) == 1
    )
    needs_bom_escape = (
        is_chunk_start & (col("line_no") != 1) & text.startswith(BYTE_ORDER_MARK)
    )
    escaped_text = when(needs_bom_escape, concat(lit(BYTE_ORDER_MARK), text)).otherwise(
        text
    )
    (
        chunked_df.withColumn("value", escaped_text)
        .sortWithinPartitions("export", "piece", "line_no")
        .select("export", "piece", "value")
        .write.option("maxRecordsPerFile", 0)
        .partitionBy("export", "piece")
        .text(folder)
    )


def scan_exports(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    """Read the files in a directory as physical lines, via ``spark.read`` or ``spark.readStream``."""
    return reader.text(folder, lineSep="\n", recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("split_start"),
        col("value").alias("text"),
    )


def read_exports(
    scanned_df: DataFrame, scratch: Scratch, encoding: str = "UTF-8"
) -> ParsedExports:
    """Validate and parse the lines from ``scan_exports``. ``encoding`` is UTF-8 or ISO-8859-1.

    The files are scanned once and materialized for all later steps, because a second scan may
    produce different splits if executors have been added or removed.
    """
    if encoding.upper() != "UTF-8":
        scanned_df = scanned_df.withColumn(
            "text", decode(col("text").cast("binary"), encoding)
        )
    numbered = scratch.keep(_number_lines(scanned_df))
    lines = _check_line_syntax(
        _assign_lines_to_records(numbered, scratch.keep(_splits(numbered)))
    )
    files_df = scratch.keep(_validate_files(lines))
    read_count, (validated_count,) = run_concurrently(
        scratch.spark, numbered.count, files_df.selectExpr("nvl(sum(lines), 0)").first
    )
    if read_count != validated_count:
        raise RuntimeError(
            f"{read_count} lines were read, but {validated_count} were checked"
        )
    accepted_df = lines.join(files_df.filter("NOT accepted"), "export", "anti")
    return ParsedExports(
        _split_fields(_assemble_records(accepted_df)), files_df.drop("export", "lines")
    )


def find_skipped_files(spark: SparkSession, folder: str) -> DataFrame | None:
    """Return the files that Spark skips as ``ParsedExports.files`` rows, or None if there are none.

    Only Hadoop success markers and checksum files are omitted.
    """
    skipped_files = []
    for path_parts, size in walk(spark, folder):
        is_hidden = any(re.search(HIDDEN_NAME, name) for name in path_parts)
        if (
            (is_hidden or not size)
            and path_parts[-1] != "_SUCCESS"
            and not path_parts[-1].endswith(".crc")
        ):
            reason = "hidden_name" if is_hidden else "empty_file"
            skipped_files.append(
                dict(
                    file_name=path_parts[-1],
                    accepted=False,
                    reason=reason,
                    landed_rows=0,
                )
            )
    return (
        spark.createDataFrame(pa.Table.from_pylist(skipped_files))
        if skipped_files
        else None
    )


def _encode_folder_name(name: Column) -> Column:
    """Encode a name as ``~`` plus its URL-safe Base64, unless it is already path-safe."""
    encoded = translate(base64(name.cast("binary")), "+/=\r\n", "-_")
    is_safe = name.rlike(r"^[\w.-]+\z") & ~concat(lit("export="), name).rlike(
        HIDDEN_NAME
    )
    return when(is_safe, name).otherwise(concat(lit("~"), encoded))


def _decode_folder_name(name: Column) -> Column:
    decoded = unbase64(translate(name, "-_~", "+/")).cast("string")
    return when(name.startswith("~"), decoded).otherwise(name)


def _count_occurrences(text: Column, character: str) -> Column:
    return octet_length(text) - octet_length(replace(text, lit(character)))


def _number_lines(scanned_df: DataFrame) -> DataFrame:
    """Add line numbers and a running count of quote-state flips within each input split.

    A line with an odd number of quotes flips the state between quoted and unquoted. Flips are
    counted per split and carried over to the next, so no window partition is larger than a split.
    """
    # Generated directly on the scan, this ID follows file order, even on a task retry.
    position = monotonically_increasing_id()
    quote_parity = _count_occurrences(col("text"), '"') % 2
    split_window = "OVER (PARTITION BY path, split_start ORDER BY position ROWS UNBOUNDED PRECEDING)"
    running_counts = (
        f"sum(flip) {split_window} AS flips_here",
        f"row_number() {split_window} AS line_no",
    )
    lines = scanned_df.withColumns({"position": position, "flip": quote_parity})
    return lines.selectExpr(*SPLIT, "text", "flip", *running_counts)


def _splits(numbered: DataFrame) -> DataFrame:
    """Return each split's export, its position there, and the quote-state flips preceding it."""
    path = url_decode(replace("path", lit("+"), lit("%2B")))
    folder, encoded_name, chunk_no = (
        regexp_extract(path, PIECE_PATH, group) for group in (1, 2, 3)
    )
    is_chunked = folder != ""
    export_window = Window.partitionBy("export").orderBy(
        chunk_no.try_cast("bigint"), *SPLIT
    )
    return (
        numbered.groupBy(SPLIT)
        .agg(F.sum("flip").alias("flips"))
        .withColumn("export", when(is_chunked, folder).otherwise(path))
        .select(
            *SPLIT,
            "export",
            when(is_chunked, _decode_folder_name(encoded_name))
            .otherwise(substring_index(path, "/", -1))
            .alias("file_name"),
            row_number().over(export_window).alias("split_no"),
            (F.sum("flips").over(export_window) - col("flips")).alias("earlier_flips"),
        )
    )


def _assign_lines_to_records(numbered: DataFrame, splits_df: DataFrame) -> DataFrame:
    """Flag whether each line starts or ends inside quotes, and assign it to a record.

    ``long_record`` numbers the multiline records and is null for single-line records.
    """
    lines = numbered.join(splits_df, SPLIT).withColumn(
        "flips", expr("earlier_flips + flips_here")
    )
    return lines.selectExpr(
        "export",
        "file_name",
        "split_no",
        "line_no",
        "split_no = 1 AND line_no = 1 AS opens_export",
        "(flips - flip) % 2 = 1 AS starts_inside",
        "flips % 2 = 1 AS ends_inside",
        "if(starts_inside OR ends_inside, (flips + 1) div 2, NULL) AS long_record",
        "NOT is_valid_utf8(text) AS bad_encoding",
        "make_valid_utf8(text) AS text",
    )


def _check_line_syntax(lines: DataFrame) -> DataFrame:
    """Check each line's quoting and count its delimiters, after balancing multiline quotes."""
    steps = [
        (
            "text",
            f"if(opens_export, trim(LEADING '{BYTE_ORDER_MARK}' FROM text), text)",
        ),
        (
            "text",
            r"if(endswith(text, '\r') AND NOT ends_inside, left(text, len(text) - 1), text)",
        ),
        (
            "closed",
            """concat(if(starts_inside, '"', ''), text, if(ends_inside, '"', ''))""",
        ),
    ]
    for name, expression in steps:
        lines = lines.withColumn(name, expr(expression))
    balanced = col("closed")
    has_quotes = balanced.contains('"')
    unquoted = when(has_quotes, regexp_replace(balanced, QUOTED_FIELD, "")).otherwise(
        balanced
    )
    syntax_checks = {
        "stray_quote": has_quotes & ~balanced.rlike(WELL_QUOTED),
        "separators": _count_occurrences(unquoted, ","),
    }
    return lines.withColumns(syntax_checks).drop("closed")


def _validate_files(lines: DataFrame) -> DataFrame:
    """Accept or reject each export using only aggregated counts and flags.

    Records aren't assembled yet, because one stray quote makes the rest of a file a single record.
    """
    expected_delimiters = len(RAW_TYPES) - 1
    # One group per multiline record, plus one for all single-line records of the export.
    group_stats_df = lines.groupBy("export", "file_name", "long_record").agg(
        bool_or("bad_encoding").alias("bad_encoding"),
        bool_or("stray_quote").alias("stray_quote"),
        bool_and("ends_inside").alias("unclosed_quote"),
        expr(
            f"""if(long_record IS NULL,
                   any(separators != {expected_delimiters} AND NOT opens_export),
                   sum(separators) != {expected_delimiters} AND NOT any(opens_export))"""
        ).alias("wrong_field_count"),
        count_if(~col("ends_inside")).alias("records"),
        count("*").alias("lines"),
    )
    reason = coalesce(*(when(bool_or(name), name) for name in REFUSAL_REASONS))
    return group_stats_df.groupBy("export", "file_name").agg(
        reason.isNull().alias("accepted"),
        reason.alias("reason"),
        when(reason.isNull(), F.sum("records") - 1).otherwise(0).alias("landed_rows"),
        F.sum("lines").alias("lines"),
    )


def _assemble_records(lines: DataFrame) -> DataFrame:
    """Assemble the text of each record, excluding headers. Only multiline records are shuffled."""
    ordered_lines = sort_array(collect_list(struct("split_no", "line_no", "text")))[
        "text"
    ]
    multiline_df = (
        lines.filter("long_record IS NOT NULL")
        .groupBy("export", "file_name", "long_record")
        .agg(
            array_join(ordered_lines, "\n").alias("text"),
            F.max("opens_export").alias("opens_export"),
        )
    )
    records_df = (
        lines.filter("long_record IS NULL")
        .select(multiline_df.columns)
        .union(multiline_df)
    )
    return records_df.filter("NOT opens_export")


def _split_fields(records_df: DataFrame) -> DataFrame:
    # A nullValue that never occurs in the data keeps quoted and unquoted empty fields distinct.
    options = {
        "escape": '"',
        "charToEscapeQuoteEscaping": '"',
        "nullValue": uuid4().hex,
    }
    # from_csv treats U+FFFF as end of input, so swap it for a placeholder while parsing.
    eof_marker = lit(chr(0xFFFF))
    placeholder = lit(f"<{uuid4().hex}>")
    fields = from_csv(
        replace("text", eof_marker, placeholder), to_ddl(RAW_TYPES), options
    )
    return records_df.select("file_name", inline(array(fields))).select(
        "file_name",
        *(replace(name, placeholder, eof_marker).alias(name) for name in RAW_TYPES),
    )
