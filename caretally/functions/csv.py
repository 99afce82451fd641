"""Column expressions for parsing and validating the CSV dialect of the exports.

Fields are comma-delimited, and records end with LF, CRLF or CR. A field that starts with a quote extends
to its closing quote, with embedded quotes escaped by doubling; anywhere else a quote is a literal character.
All patterns use possessive quantifiers, so matching takes linear time and constant stack space on any input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    array_size,
    concat,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    size,
    split,
    substring,
    transform,
    when,
)

from caretally.functions.text import WHITESPACE

OK = "ok"

_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_CONTENT}"|[^",\r\n][^,\r\n]*+)?+'
_BLANK_FIELD = rf'(?:"{WHITESPACE}*+"|{WHITESPACE}*+)'


def has_valid_quoting(text: Column) -> Column:
    """Return whether every quoted field is closed and followed by a comma or the end of its record."""
    return ~text.contains('"') | text.rlike(rf"\A{_FIELD}(?:[,\r\n]{_FIELD})*+\z")


def has_unclosed_quote(text: Column) -> Column:
    """Return whether the text ends inside a quoted field, assuming it starts at a field boundary."""
    return text.rlike(rf'\A(?:{_FIELD}[,\r\n])*+"{_QUOTED_CONTENT}\z')


def is_blank(record: Column) -> Column:
    """Return whether every field in the record is empty or whitespace."""
    return record.rlike(rf"\A{_BLANK_FIELD}(?:,{_BLANK_FIELD})*+\z")


def split_records(text: Column) -> Column:
    """Split validly quoted text into records, dropping blank records and line terminators."""
    record_pattern = rf"\G({_FIELD}(?:,{_FIELD})*+)(?:[\r\n]++|\z)"
    return F.filter(
        regexp_extract_all(text, lit(record_pattern), 1),
        lambda record: ~is_blank(record),
    )


def split_values(record: Column) -> Column:
    """Split a validly quoted record into fields, stripping enclosing quotes and unescaping doubled quotes."""
    return when(
        record.contains('"'), transform(_split_raw_fields(record), _unquote)
    ).otherwise(split(record, ","))


def count_fields(record: Column) -> Column:
    comma_count = octet_length(record) - octet_length(replace(record, lit(",")))
    return when(record.contains('"'), size(_split_raw_fields(record))).otherwise(
        comma_count + 1
    )


def validation_status(
    is_quoting_valid: Column, header: Column, max_field_count: Column
) -> Column:
    """Return a file's validation error code, or 'ok'. Missing trailing fields and a missing header are allowed."""
    return (
        when(~is_quoting_valid, "bad_quote")
        .when(
            array_size(array_distinct(header)) < array_size(header), "duplicate_header"
        )
        .when(max_field_count > array_size(header), "extra_fields")
        .otherwise(OK)
    )


def column_indices(header: Column, columns: Sequence[str]) -> Column:
    """Return the zero-based header index of each requested column, or -1 if it is missing."""
    return transform(
        lit(list(columns)), lambda name: (array_position(header, name) - 1).cast("int")
    )


def _split_raw_fields(record: Column) -> Column:
    return regexp_extract_all(concat(record, lit(",")), lit(rf"\G({_FIELD}),"), 1)


def _unquote(field: Column) -> Column:
    content = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(content, lit('""'), lit('"'))).otherwise(
        field
    )
