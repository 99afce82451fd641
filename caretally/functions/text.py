"""String predicates. "Whitespace" means any Unicode whitespace; "space" means U+0020 only."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, trim

WHITESPACE = r"\p{IsWhite_Space}"


def is_whitespace(text: Column) -> Column:
    """Return whether the text is empty or whitespace-only. Null input returns null."""
    return text.rlike(rf"\A{WHITESPACE}*+\z")


def has_content(text: Column) -> Column:
    """Return whether the text contains any non-space character. Null input returns false."""
    return text.isNotNull() & (trim(text) != "")


def exceeds_max_length(column: str, max_length: int) -> Column:
    """Return whether a string column exceeds `max_length` characters, ignoring trailing spaces."""
    # The byte length check is cheap and short-circuits the character count for almost all values.
    return expr(
        f"octet_length({column}) > {max_length} AND length(rtrim({column})) > {max_length}"
    )
