"""Parse CSV files stored as table rows (file_id, kind, content), each with its own header."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_size,
    coalesce,
    col,
    concat,
    get,
    lit,
    posexplode,
    repeat,
    size,
    substr,
    transform,
    when,
)

from caretally.functions import csv
from caretally.operators.rows import filter_without_pushdown
from caretally.schema import Table

UPLOAD_ORDER = ("file_id", "record_no")

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def parse_uploads(uploads_df: DataFrame) -> DataFrame:
    """Parse each file into its validation status (`verdict`), header `names` and, if 'ok', data records (`body`).

    The raw `content` is retained only for malformed files.
    """
    content = col("content")
    text = when(
        content.startswith(_BYTE_ORDER_MARK), substr(content, lit(2))
    ).otherwise(content)
    max_fields = array_max(transform("lines", csv.count_fields))
    is_ok = col("verdict") == csv.OK
    return (
        uploads_df.withColumn("text", text)
        .withColumn("lines", csv.split_records(col("text")))
        .withColumn("names", csv.split_values(get("lines", 0)))
        .withColumn(
            "verdict",
            csv.validation_status(
                csv.has_valid_quoting(col("text")), col("names"), max_fields
            ),
        )
        .withColumn("body", when(is_ok, F.slice("lines", 2, size("lines"))))
        .select(
            "file_id",
            "kind",
            "verdict",
            "names",
            "body",
            when(~is_ok, content).alias("content"),
        )
    )


def summarize_file_validation(parsed_df: DataFrame) -> DataFrame:
    """Return each parsed file's validation status and, if it is valid, its record count."""
    return parsed_df.select(
        "file_id", "kind", "verdict", array_size("body").cast("bigint").alias("records")
    )


def filter_malformed_files(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed files that failed validation and therefore yield no records."""
    return filter_without_pushdown(parsed_df, col("verdict") != csv.OK).select(
        "file_id", "kind", "verdict", "content"
    )


def extract_upload_records(parsed_df: DataFrame, table: Table) -> DataFrame:
    """Extract string records from the valid files for `table`, numbered from 1 within each file."""
    # Exploding the column directly would make Catalyst infer a filter that reparses every file.
    body = coalesce("body", array())
    records_df = (
        parsed_df.filter(col("kind") == table.name)
        .withColumn("places", csv.column_indices(col("names"), table.columns))
        .select("file_id", "places", posexplode(body).alias("index", "text"))
        .withColumns(
            {
                "record_no": col("index").cast("bigint") + 1,
                "width": csv.count_fields(col("text")),
            }
        )
    )
    return map_fields_by_header(records_df, table, UPLOAD_ORDER)


def map_fields_by_header(
    records_df: DataFrame, table: Table, passthrough_columns: tuple[str, ...]
) -> DataFrame:
    """Split each record's `text` (`width` fields) into the table's columns, using the header indices in `places`.

    Columns missing from the header are null. Missing trailing fields in a short record are ''.
    """
    missing_field_count = array_max("places") + 1 - col("width")
    return (
        records_df.withColumn(
            "text", concat("text", repeat(lit(","), missing_field_count))
        )
        .withColumn("values", csv.split_values(col("text")))
        .selectExpr(
            *passthrough_columns,
            *[
                f"get(values, places[{i}]) AS {name}"
                for i, name in enumerate(table.columns)
            ],
        )
    )
