"""Parse exported strings into booleans, integers and timestamps. Invalid input returns null and never raises."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    convert_timezone,
    expr,
    least,
    lit,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    substring,
    when,
)

from caretally.functions.text import WHITESPACE, is_whitespace

# These patterns only check the format; the subsequent cast rejects invalid dates and times.
_DATE = r"(?!0000)\d\d\d\d-\d\d-\d\d"
_TIME = r"\d\d:\d\d(?::\d\d(?:\.\d{1,9}+)?+)?+"
_ZONE = r"(?:Z|[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00))"
_ISO_TIMESTAMP = rf"\A{_DATE}(?:[T ]{_TIME}{_ZONE}?+)?+\z"
_MONTH_FIRST_DATE = r"\A([0-9]{2})/([0-9]{2})/([0-9]{4})((?: [0-9]{2}:[0-9]{2})?)\z"
_LEADING_INTEGER = rf"\A{WHITESPACE}*+([+-]?[0-9]++)"

_DATE_LENGTH = len("YYYY-MM-DD")
_MILLISECOND_LENGTH = len("YYYY-MM-DD HH:MM:SS.mmm")
_OFFSET_LENGTH = len("+HH:MM")


def null_if_any(text: Column, null_values: Sequence[str]) -> Column:
    """Replace exact matches of any of `null_values` with null. The text is not trimmed."""
    return when(~text.isin(*null_values), text) if null_values else text


def parse_flag(text: Column, any_case: bool = False) -> Column:
    """Parse 'True' and 'False' as booleans. A cast would also accept 'yes' and '1', which are invalid here."""
    if any_case:
        return when(text.rlike(r"(?i)\Atrue\z"), True).when(
            text.rlike(r"(?i)\Afalse\z"), False
        )
    return when(text == "True", True).when(text == "False", False)


def parse_integer(text: Column) -> Column:
    """Parse the leading 32-bit integer, so '2.0' and ' 2 visits' both return 2."""
    # Fast path: most values are single-digit codes, which don't need the regex.
    is_digit = (octet_length(text) == 1) & text.between("0", "9")
    leading_integer = nullif(regexp_extract(text, _LEADING_INTEGER, 1), lit(""))
    return when(is_digit, text).otherwise(leading_integer).try_cast("int")


def is_missing_time(text: Column) -> Column:
    """Return whether a date field is missing, as opposed to malformed."""
    return text.isNull() | (text == "None") | is_whitespace(text)


def month_first_as_iso(text: Column) -> Column:
    """Convert 'MM/DD/YYYY' and 'MM/DD/YYYY HH:MM' to ISO format. Other text is unchanged."""
    return regexp_replace(text, _MONTH_FIRST_DATE, "$3-$1-$2$4")


def parse_timestamp(text: Column, source_zone: str = "UTC") -> Column:
    """Parse an ISO 8601 date or timestamp to a TIMESTAMP_NTZ in UTC, truncated to milliseconds.

    Times without a zone are interpreted in `source_zone`; in a DST gap or overlap, the offset from before
    the transition applies. Date-only values are midnight UTC. The session time zone has no effect.
    """
    length = octet_length(text)
    sign = substring(text, -_OFFSET_LENGTH, 1)
    has_offset = (length > _DATE_LENGTH) & sign.isin("+", "-")
    zone_length = (
        when(text.endswith("Z"), 1).when(has_offset, _OFFSET_LENGTH).otherwise(0)
    )
    wall_clock_text = substring(
        text, 1, least(length - zone_length, lit(_MILLISECOND_LENGTH))
    )
    wall_clock = wall_clock_text.try_cast("timestamp_ntz")

    offset_minutes = substring(text, -5, 2).try_cast("int") * 60 + substring(
        text, -2, 2
    ).try_cast("int")
    offset = when(sign == "-", -offset_minutes).otherwise(offset_minutes) * expr(
        "INTERVAL 1 MINUTE"
    )
    utc = when(has_offset, wall_clock - offset)
    if source_zone != "UTC":
        is_local = (length > _DATE_LENGTH) & ~text.endswith("Z")
        utc = utc.when(
            is_local, convert_timezone(lit(source_zone), lit("UTC"), wall_clock)
        )
    return when(text.rlike(_ISO_TIMESTAMP), utc.otherwise(wall_clock))
