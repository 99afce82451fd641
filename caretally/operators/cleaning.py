"""Cast and validate exported records in a single pass, without a shuffle."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    struct,
    transform,
    when,
)

from caretally.functions import parsing
from caretally.functions.text import exceeds_max_length
from caretally.operators.rows import filter_without_pushdown
from caretally.schema import Field, Table


@dataclass(frozen=True)
class CleaningRules:
    """Parsing options for a source system's exports.

    `source_zone` is the time zone assumed for timestamps without one. `lenient` keeps more records:
    month-first dates are accepted, flags are case-insensitive, 'None' is null in any optional string
    field, and an unparseable integer or optional timestamp becomes null instead of rejecting the record.
    """

    source_zone: str = "UTC"
    lenient: bool = False


DEFAULT_RULES = CleaningRules()
LENIENT_RULES = CleaningRules(lenient=True)


def annotate_records(
    records: DataFrame, table: Table, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Cast each record's fields to their schema types and add four validation columns.

    - `raw`: the original field values.
    - `dropped`: why cleaning drops the record, as (reason, column_name), or null. The reason is
      'invalid_date' or 'missing_schedule'.
    - `bad_integer`: whether an integer field was populated but could not be parsed.
    - `violations`: the violated column constraints, each as (reason, column_name), or null. The
      reason is 'null' for a missing identifier, 'too_long' for a string over its limit after trimming
      trailing spaces, and 'bad_integer' for an integer that is unparseable or overflows 32 bits.

    Other columns pass through. Catalyst prunes any columns the caller does not use.
    """
    parsed = records.withColumns(_build_parsed_arrays(table, rules))
    return parsed.withColumns(_build_annotated_columns(table, rules)).drop(
        "_times", "_integers"
    )


def filter_valid_records(annotated: DataFrame) -> DataFrame:
    """Return the annotated records that have no drop reason."""
    return filter_without_pushdown(annotated, col("dropped").isNull())


def clean_records(
    records: DataFrame, table: Table, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return typed rows with their `bad_integer` flag, excluding those with an invalid date or no schedule."""
    return filter_valid_records(annotate_records(records, table, rules)).drop(
        "raw", "dropped", "violations"
    )


def truncate_to_limits(df: DataFrame, table: Table) -> DataFrame:
    """Truncate strings to their column limits. Rows without a violation lose only trailing spaces."""
    return df.withColumns(_build_truncated_columns(table))


def raw_value(table: Table, column_name: Column) -> Column:
    """Return an annotated record's raw value for the field named by `column_name`."""
    return map_from_arrays(lit(table.columns), array("raw.*"))[column_name]


# The expressions below are large and identical for every export or micro-batch, so they are cached.
@cache
def _build_parsed_arrays(table: Table, rules: CleaningRules) -> dict[str, Column]:
    """Build expressions that parse a record's timestamps and integers into one array each.

    Repeating the parser for each column would make Spark generate a method too large for the JVM to
    JIT-compile, which then runs several times slower.
    """
    times = array(*[field.name for field in table.times])
    if rules.lenient:
        times = transform(times, parsing.month_first_as_iso)
    return {
        "_times": transform(
            times, lambda text: parsing.parse_timestamp(text, rules.source_zone)
        ),
        "_integers": transform(
            array(*[_nullify_missing(field, rules) for field in table.integers]),
            parsing.parse_integer,
        ),
    }


@cache
def _build_annotated_columns(table: Table, rules: CleaningRules) -> dict[str, Column]:
    typed = {field: _cast_field(field, table, rules) for field in table.fields}
    bad_integers = {
        field: typed[field].isNull() & _nullify_missing(field, rules).isNotNull()
        for field in table.integers
    }
    return {field.name: value for field, value in typed.items()} | {
        "raw": struct(*table.columns),
        "dropped": _build_drop_reason(
            {field: typed[field] for field in table.times}, rules
        ),
        "bad_integer": reduce(or_, bad_integers.values()),
        "violations": _build_violations(table, {} if rules.lenient else bad_integers),
    }


@cache
def _build_truncated_columns(table: Table) -> dict[str, Column]:
    truncate_sql = (
        "if(octet_length({0.name}) > {0.limit}, left({0.name}, {0.limit}), {0.name})"
    )
    return {
        field.name: expr(truncate_sql.format(field))
        for field in table.fields
        if field.limit
    }


def _nullify_missing(field: Field, rules: CleaningRules) -> Column:
    """Return the raw field, or null if it matches one of the field's null markers."""
    null_markers = field.null_marks + (
        field.lenient_null_marks if rules.lenient else ()
    )
    return parsing.null_if_any(col(field.name), null_markers)


def _cast_field(field: Field, table: Table, rules: CleaningRules) -> Column:
    if field in table.times:
        return col("_times")[table.times.index(field)].cast(field.type)
    if field in table.integers:
        return col("_integers")[table.integers.index(field)]
    if field in table.flags:
        return parsing.parse_flag(col(field.name), any_case=rules.lenient)
    return _nullify_missing(field, rules)


def _build_drop_reason(times: Mapping[Field, Column], rules: CleaningRules) -> Column:
    invalid_dates = [
        when(
            time.isNull() & ~parsing.is_missing_time(col(field.name)),
            _build_issue_struct("invalid_date", field),
        )
        for field, time in times.items()
        if field.required or not rules.lenient
    ]
    missing_schedules = [
        when(time.isNull(), _build_issue_struct("missing_schedule", field))
        for field, time in times.items()
        if field.required
    ]
    return coalesce(
        *invalid_dates,
        *missing_schedules,
        lit(None).cast("struct<reason: string, column_name: string>"),
    )


def _build_violations(table: Table, bad_integers: Mapping[Field, Column]) -> Column:
    checks = {}
    for field in table.fields:
        if field in bad_integers:
            checks["bad_integer", field] = bad_integers[field]
        if field.type == "string" and field.required:
            checks["null", field] = isnull(field.name)
        if field.limit:
            checks["too_long", field] = exceeds_max_length(field.name, field.limit)
    violations = array(
        *[
            when(check, _build_issue_struct(*violation))
            for violation, check in checks.items()
        ]
    )
    return when(reduce(or_, checks.values()), F.filter(violations, isnotnull))


def _build_issue_struct(reason: str, field: Field) -> Column:
    return expr(f"named_struct('reason', '{reason}', 'column_name', '{field.name}')")
