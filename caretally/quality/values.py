"""Value-level checks on exports: column profiles and the outcome of parsing and cleaning each field."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, length, when

from caretally.functions import parsing
from caretally.functions.text import WHITESPACE, is_whitespace
from caretally.operators.cleaning import (
    DEFAULT_RULES,
    CleaningRules,
    annotate_records,
    filter_valid_records,
)
from caretally.schema import Table

_WHOLE_NUMBER_PATTERN = rf"\A{WHITESPACE}*+[+-]?[0-9]++(?:\.0*+)?{WHITESPACE}*+\z"


def column_profile(records: DataFrame, table: Table) -> DataFrame:
    """Profile each column per export: missing, placeholder and distinct value counts, and maximum length."""
    value, frequency = col("value"), col("copies")
    conditions = {
        "null_values": value.isNull(),
        "empty_values": value == "",
        "blank_values": (value != "") & is_whitespace(value),
        "none_values": value == "None",
    }
    # Pre-aggregate by value so that each condition is evaluated once per distinct value.
    return (
        records.unpivot("export_date", table.columns, "column_name", "value")
        .groupBy("export_date", "column_name", "value")
        .agg(count("*").alias("copies"))
        .groupBy("export_date", "column_name")
        .agg(
            F.sum(frequency).alias("total_rows"),
            *[
                F.sum(when(condition, frequency).otherwise(0)).alias(name)
                for name, condition in conditions.items()
            ],
            count(value).alias("distinct_values"),
            F.max(length(value)).alias("max_length"),
        )
    )


def timestamp_outcomes(
    records: DataFrame, table: Table, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Classify each record's date fields as 'missing', 'valid' or 'invalid', and return the parsed UTC values."""
    text = parsing.month_first_as_iso(col("text")) if rules.lenient else col("text")
    outcome = when(col("utc_value").isNotNull(), "valid").when(
        parsing.is_missing_time(text), "missing"
    )
    return (
        records.unpivot(
            "row_no", [field.name for field in table.times], "column_name", "text"
        )
        .withColumn("utc_value", parsing.parse_timestamp(text, rules.source_zone))
        .select(
            "row_no",
            "column_name",
            outcome.otherwise("invalid").alias("outcome"),
            "utc_value",
        )
    )


def integer_outcomes(records: DataFrame, table: Table) -> DataFrame:
    """Classify each record's integer fields as 'missing', 'valid', 'truncated' or 'invalid', and return the parsed values.

    A truncated value, such as '3.9' or '1e3', is silently loaded as its leading digits.
    """
    normalized_columns = {
        field.name: parsing.null_if_any(col(field.name), field.null_marks)
        for field in table.integers
    }
    text = col("text")
    outcome = (
        when(text.isNull(), "missing")
        .when(col("integer_value").isNull(), "invalid")
        .when(text.rlike(_WHOLE_NUMBER_PATTERN), "valid")
        .otherwise("truncated")
    )
    return (
        records.withColumns(normalized_columns)
        .unpivot("row_no", list(normalized_columns), "column_name", "text")
        .withColumn("integer_value", parsing.parse_integer(text))
        .select("row_no", "column_name", outcome.alias("outcome"), "integer_value")
    )


def flag_outcomes(records: DataFrame, table: Table) -> DataFrame:
    """Classify each record's flags as 'missing', 'valid', 'wrong_case' or 'invalid', and return the parsed values.

    A 'wrong_case' flag would parse under the lenient rules.
    """
    text = col("text")
    outcome = (
        when(text.isNull() | (text == ""), "missing")
        .when(parsing.parse_flag(text).isNotNull(), "valid")
        .when(parsing.parse_flag(text, any_case=True).isNotNull(), "wrong_case")
        .otherwise("invalid")
    )
    flags = records.unpivot(
        "row_no", [field.name for field in table.flags], "column_name", "text"
    )
    return flags.select(
        "row_no",
        "column_name",
        outcome.alias("outcome"),
        parsing.parse_flag(text).alias("flag_value"),
    )


def nulled_values(
    records: DataFrame, table: Table, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Count the retained `records` per column and `raw_value` that cleaning converts to null.

    No other check reports these. Most are placeholders, but nulling a flag spelled 'yes' is data loss.
    """
    nulled_exprs = [
        expr(f"if({name} IS NULL, raw.{name}, NULL) AS {name}")
        for name in table.columns
    ]
    return (
        filter_valid_records(annotate_records(records, table, rules))
        .select(*nulled_exprs)
        .unpivot([], table.columns, "column_name", "raw_value")
        .filter(col("raw_value").isNotNull())
        .groupBy("column_name", "raw_value")
        .agg(count("*").alias("records"))
    )
