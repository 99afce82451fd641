"""Read CSV files of any size in parallel, using each file's own header and preserving its text exactly.

Spark's CSV source is unsuitable for these exports. Notes contain line breaks, and with `multiLine` it reads
a whole file in one task. It also accepts invalid quoting, and applies the first file's header to all files.

Files are therefore read as lines, which Spark can split freely. For each line, the ending quote state (inside
or outside quotes) is computed for both starting states. Composing these transitions across a file's splits,
and then across each split's lines, identifies the multiline records. Only their text is shuffled.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    desc,
    expr,
    last,
    lead,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode_outer,
    size,
    sort_array,
    split,
    struct,
    when,
)

from caretally.functions import csv
from caretally.operators.rows import create_small_df, union_all
from caretally.schema import Table
from caretally.session import JOB_ERRORS, describe_error
from caretally.sources.csv_uploads import map_fields_by_header
from caretally.sources.files import Location
from caretally.workspace import cache_in_scope, materialize, materialize_with_metric

FILE_ORDER = ("file", "line")

_FILE_KEYS = ["input", "file_offset"]
_SPLIT_KEYS = ["input", "file", "split"]
_SCAN_SCHEMA = "input int, file string, split bigint, value string"

# Sentinel `width` values for records whose fields are not counted.
_BLANK, _BADLY_QUOTED = 0, -1


class UnreadableInputError(ValueError):
    """A CSV input is missing or malformed."""


class CsvInputs(NamedTuple):
    """The `records` parsed from multiple inputs, and error messages for unreadable inputs, keyed by input index."""

    records: DataFrame
    problems: dict[int, str]


def read_csv(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read string records from a file, directory or glob, with the `file` and `line` where each starts.

    Blank records are skipped. Validation is eager: invalid quoting, a duplicate header name, a record with
    more fields than its header, or a missing or corrupt input raises `UnreadableInputError`.
    """
    records_df, errors = read_csv_inputs(spark, [path], table)
    if errors:
        raise UnreadableInputError(errors[0])
    return records_df.drop("input", "position")


def read_csv_inputs(
    spark: SparkSession, paths: Sequence[str], table: Table
) -> CsvInputs:
    """Like `read_csv`, but read multiple inputs in the same Spark jobs. An error in one does not affect the others.

    Column `input` is the index into `paths`, and `position` is the line number across all of that input's files.
    """
    scans = {
        index: scan
        for index, path in enumerate(paths)
        if (scan := _scan_input(spark, path, index)) is not None
    }
    errors = {
        index: f"No CSV input at {path}"
        for index, path in enumerate(paths)
        if index not in scans
    }
    try:
        records_df, parse_errors = _parse_scans(spark, scans.values(), table)
    except JOB_ERRORS:
        read_errors = {
            index: cause
            for index, scan in scans.items()
            if (cause := _get_read_error(scan))
        }
        if not read_errors:
            raise
        errors |= {
            index: f"Cannot read {paths[index]}: {cause}"
            for index, cause in read_errors.items()
        }
        records_df, parse_errors = _parse_scans(
            spark,
            [scan for index, scan in scans.items() if index not in read_errors],
            table,
        )
    return CsvInputs(records_df, errors | parse_errors)


def write_csv(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write CSV files with headers that round-trip through `read_csv`, except that null becomes ''."""
    writer = df.write.options(
        header=True,
        escape='"',
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    (writer.partitionBy(partition_by) if partition_by else writer).csv(path)


def _scan_input(spark: SparkSession, path: str, input_index: int) -> DataFrame | None:
    """Read an input as LF-delimited lines with their `file` and `split`, or return None if it has no files."""
    # The unique option prevents Spark from reusing lines cached by an earlier read.
    reader = spark.read.option("readId", uuid.uuid4().hex)
    scan_df = (
        reader.text(path, lineSep="\n", recursiveFileLookup=True)
        if Location(spark, path).matches()
        else None
    )
    if scan_df is None or not scan_df.inputFiles():
        return None
    source_exprs = (
        f"{input_index} AS input",
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
    )
    return scan_df.selectExpr(*source_exprs, "value")


def _get_read_error(scan_df: DataFrame) -> str | None:
    try:
        scan_df.write.format("noop").mode("append").save()
    except JOB_ERRORS as error:
        return describe_error(error)
    return None


def _parse_scans(
    spark: SparkSession, scans: Collection[DataFrame], table: Table
) -> CsvInputs:
    records_df = _assemble_records(
        union_all(scans or [create_small_df(spark, [], _SCAN_SCHEMA)])
    )
    is_ok = col("verdict") == csv.OK
    files_df, any_malformed = materialize_with_metric(
        _validate_files(records_df, table), "csv-headers", bool_or(~is_ok)
    )
    errors = {}
    if any_malformed:
        first_malformed_df = (
            files_df.filter(~is_ok)
            .groupBy("input")
            .agg(F.min("file"), min_by("verdict", "file"))
        )
        errors = {
            index: f"Malformed CSV ({status}): {file}"
            for index, file, status in first_malformed_df.collect()
        }
    body_df = (
        records_df.drop("file")
        .join(files_df.filter(is_ok), _FILE_KEYS)
        .filter(col("position") > col("header_position"))
    )
    numbered_df = body_df.withColumn("line", col("position") - col("file_offset"))
    return CsvInputs(
        map_fields_by_header(numbered_df, table, ("input", "position", *FILE_ORDER)),
        errors,
    )


def _assemble_records(scan_df: DataFrame) -> DataFrame:
    """Return the `text` and `width` (field count) of every non-blank record, including headers."""
    lines_df = cache_in_scope(_parse_lines(scan_df))
    splits_df, has_open_quotes = materialize_with_metric(
        _summarize_splits(lines_df), "csv-splits", bool_or("opens_quotes")
    )
    records_df = lines_df.join(splits_df, _SPLIT_KEYS).withColumn(
        "position", col("id") + col("id_to_position")
    )
    if has_open_quotes:
        records_df = _merge_multiline_records(records_df)
    return records_df.filter(col("width") != _BLANK).select(
        *_FILE_KEYS, "file", "position", "text", "width"
    )


def _parse_lines(scan_df: DataFrame) -> DataFrame:
    """Return each line's `text`, `ending`, `width`, and whether it ends in quotes if it starts `outside` or `inside` them.

    For the last line of a multiline record, `closes_well` is true if its quoting is valid.
    """
    # The scan splits only on LF, because the default separators could not be distinguished afterwards.
    value, text = col("value"), col("text")
    segments = when(value.contains("\r"), split(value, "\r")).otherwise(array(value))
    remaining_segments = col("last") - col("nth")
    has_quote = text.contains('"')
    continuation_text = concat(lit('"'), text)
    return (
        scan_df.withColumns({"is_crlf": value.endswith("\r"), "pieces": segments})
        .withColumn("last", size("pieces") - 1 - col("is_crlf").cast("int"))
        .select(
            *_SPLIT_KEYS,
            "is_crlf",
            "last",
            posexplode_outer("pieces").alias("nth", "text"),
        )
        .filter(remaining_segments >= 0)
        .select(
            *_SPLIT_KEYS,
            monotonically_increasing_id().alias("id"),
            text,
            when(remaining_segments > 0, "\r")
            .when(col("is_crlf"), "\r\n")
            .otherwise("\n")
            .alias("ending"),
            _count_record_fields(text).alias("width"),
            (has_quote & csv.has_unclosed_quote(text)).alias("outside"),
            (~has_quote | csv.has_unclosed_quote(continuation_text)).alias("inside"),
            (has_quote & csv.has_valid_quoting(continuation_text)).alias("closes_well"),
        )
    )


def _count_record_fields(record: Column) -> Column:
    sentinel_width = when(csv.is_blank(record), _BLANK).when(
        ~csv.has_valid_quoting(record), _BADLY_QUOTED
    )
    return sentinel_width.otherwise(csv.count_fields(record))


def _with_quote_state(
    segments_df: DataFrame, window: WindowSpec, initial_state: Column
) -> DataFrame:
    """Add `begins_inside` and `ends_inside` to consecutive segments (lines or splits) of a file.

    A segment whose ending state is independent of its starting state resets the quote state. Any other
    segment preserves or toggles it, so only the toggles since the last reset matter.
    """
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    reset_state = when(
        col("outside") == col("inside"), col("outside").cast("int") - col("flips")
    )
    last_reset_state = coalesce(
        last(reset_state, ignorenulls=True).over(preceding_rows),
        initial_state.cast("int"),
    )
    return (
        segments_df.withColumn(
            "flips", count_if(col("outside") & ~col("inside")).over(preceding_rows)
        )
        .withColumn(
            "begins_inside", (last_reset_state + col("flips")).bitwiseAND(1) == 1
        )
        .withColumn(
            "ends_inside",
            when(col("begins_inside"), col("inside")).otherwise(col("outside")),
        )
    )


def _summarize_splits(lines_df: DataFrame) -> DataFrame:
    """Return each split's line offsets, starting quote state, and first closing line in a later split (`next_exit`)."""
    outside = col("outside")
    inside = col("inside")
    summary_df = lines_df.groupBy(*_SPLIT_KEYS).agg(
        count("*").alias("lines"),
        F.max("id").alias("last_id"),
        bool_or(outside).alias("opens_quotes"),
        F.min(when(~inside, struct("id", "closes_well"))).alias("first_exit"),
        F.max(when(outside == inside, struct("id", "outside"))).alias("last_settling"),
        collect_list(when(outside & ~inside, col("id"))).alias("flipping"),
    )
    has_reset = col("last_settling").isNotNull()
    toggles_since_reset = F.filter(
        "flipping", lambda line_id: ~has_reset | (line_id > col("last_settling.id"))
    )
    is_toggled = size(toggles_since_reset).bitwiseAND(1) == 1
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("input").orderBy("file", "split")
    )
    file_window = Window.partitionBy("input", "file").orderBy("split")
    transitions_df = summary_df.withColumns(
        {
            "outside": coalesce("last_settling.outside", lit(False)) != is_toggled,
            "inside": coalesce("last_settling.outside", lit(True)) != is_toggled,
            "id_to_position": cumulative_lines - col("last_id"),
            "file_offset": cumulative_lines - F.sum("lines").over(file_window),
        }
    )
    later_splits = (
        Window.partitionBy("input", "file")
        .orderBy(desc("split"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    closing_position = (col("first_exit.id") + col("id_to_position")).alias("position")
    first_closing_line = when(
        col("first_exit").isNotNull(),
        struct(closing_position, "first_exit.closes_well"),
    )
    return _with_quote_state(transitions_df, file_window, lit(False)).select(
        *[*_SPLIT_KEYS, "last_id", "id_to_position", "file_offset", "opens_quotes"],
        col("begins_inside").alias("split_begins_inside"),
        last(first_closing_line, ignorenulls=True)
        .over(later_splits)
        .alias("next_exit"),
    )


def _merge_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Reassemble records that contain quoted line breaks.

    Lines are merged only up to a valid closing quote. A line with an unmatched quote remains a separate
    record and is flagged as badly quoted, regardless of the distance to the next quote.
    """
    split_window = Window.partitionBy("last_id").orderBy("position")
    closing_line = coalesce(
        lead(struct("position", "closes_well")).over(split_window), "next_exit"
    )
    spans_df = (
        _with_quote_state(
            lines_df.filter("outside OR NOT inside"),
            split_window,
            col("split_begins_inside"),
        )
        .filter("begins_inside != ends_inside")
        .withColumn("closing", closing_line)
        .filter("ends_inside AND closing.closes_well")
        .selectExpr(
            "input",
            "position AS begins",
            "explode(sequence(position, closing.position)) AS position",
        )
    )
    spans_df = materialize(spans_df, "csv-broken-lines")
    join_keys = ["input", "position"]
    text = expr(
        "concat_ws('', transform(pieces, (one, i) -> concat_ws('', get(pieces, i - 1).ending, one.text)))"
    )
    merged_df = (
        lines_df.join(spans_df, join_keys)
        .groupBy(*_FILE_KEYS, "file", "begins")
        .agg(
            sort_array(collect_list(struct("position", "text", "ending"))).alias(
                "pieces"
            )
        )
        .select(
            *_FILE_KEYS, "file", col("begins").alias("position"), text.alias("text")
        )
        .withColumn("width", _count_record_fields(col("text")))
    )
    # File validation and the caller both read these records, so materialize them to merge only once.
    merged_df = materialize(merged_df, "csv-broken-records")
    return (
        lines_df.join(spans_df, join_keys, "left_anti")
        .select(*merged_df.columns)
        .union(merged_df)
    )


def _validate_files(records_df: DataFrame, table: Table) -> DataFrame:
    """Return the validation status and the header indices of the table's columns for each file that has records."""
    return (
        records_df.groupBy(*_FILE_KEYS, "file")
        .agg(
            F.min("position").alias("header_position"),
            min_by("text", "position").alias("header"),
            collect_set("width").alias("widths"),
        )
        .withColumns(
            {
                "names": csv.split_values(col("header")),
                "bad": array_contains("widths", _BADLY_QUOTED),
            }
        )
        .select(
            *[*_FILE_KEYS, "file", "header_position"],
            csv.validation_status(~col("bad"), col("names"), array_max("widths")).alias(
                "verdict"
            ),
            csv.column_indices(col("names"), table.columns).alias("places"),
        )
    )
