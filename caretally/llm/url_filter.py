"""Allow or block URLs by host and path rules, without joining the pages to the rules.

Each URL is expanded into lookup keys, one per host suffix and path prefix that a rule could specify. One Bloom filter
cascade, built over the keys of all pages, identifies exactly which keys are rules. A second, built over the rules,
identifies the block rules. Both are shipped to the executors, so evaluation is map-only and unaffected by host skew.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    call_function,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    get,
    length,
    lit,
    regexp_extract,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    translate,
    when,
)

from caretally.llm.bloom import build_cascade
from caretally.llm.text import let

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "host string, path string, verdict string"

MAX_RULE_SHAPES = 50_000
"""Maximum number of distinct rule shapes, where a shape is a (host label count, path length) pair."""

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    keep_columns: Sequence[str] = ("page_id",),
) -> DataFrame:
    """Return each page's `keep_columns`, the `host` and `path` of its `url`, the matching `rule` and the `verdict`.

    A rule (`RULE_SCHEMA`) matches its host and all subdomains when its path is a prefix of the URL's path. The longest
    match wins; ties go to the longer host, then to blocking. With no match, `rule` is null and the verdict is `default`.

    A null URL, or one without `://`, has an empty host and path. URLs may be of any length. Null and duplicate ids pass
    through. Rules without a host or a known verdict are ignored, a null rule path is treated as empty, and duplicate
    rules count once. Either input may be empty. `pages` is scanned twice and must not change between scans.
    """
    path = coalesce("path", lit(""))
    valid_rules = rules.filter(
        (col("host") != "")
        & col("verdict").isin(ALLOW, BLOCK)
        & path.rlike(r"\A(/|\z)")
    )
    rule_keys = valid_rules.select(
        concat(_lower_ascii(col("host")), path).alias("key"), "verdict"
    )
    shape = size(split("host", r"\.")), length(path)
    shapes = valid_rules.select(*shape).distinct().limit(MAX_RULE_SHAPES + 1).collect()
    if len(shapes) > MAX_RULE_SHAPES:
        raise ValueError(f"The rules come in more than {MAX_RULE_SHAPES} shapes.")

    url = coalesce(col("url").cast("string"), lit(""))
    parsed = pages.select(
        struct(*keep_columns).alias("row"),
        _lower_ascii(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    ).withColumn("keys", _lookup_keys_longest_first(shapes))
    rule_cascade = build_cascade(rule_keys, parsed.select(explode("keys").alias("key")))
    block_cascade = build_cascade(rule_keys.filter(col("verdict") == BLOCK), rule_keys)

    match_index = array_position(rule_cascade.contains(col("keys")), True) - 1
    evaluated = parsed.withColumns(
        {"winner": match_index, "blocks": block_cascade.contains(col("keys"))}
    )
    verdict = (
        when(col("winner") < 0, default)
        .when(get("blocks", "winner"), BLOCK)
        .otherwise(ALLOW)
    )
    return evaluated.select(
        "row.*",
        "host",
        "path",
        get("keys", "winner").alias("rule"),
        verdict.alias("verdict"),
    )


def _lookup_keys_longest_first(shapes: Sequence[tuple[int, int]]) -> Column:
    """Build one lookup key from `host` and `path` for each rule shape that could match them, longest first."""

    def build_sortable_key(shape: Column) -> Column:
        suffix = call_function("substring_index", col("host"), lit("."), -shape[0])
        key = concat(suffix, substring("path", 1, shape[1]))
        return struct(length(key), length(suffix), key.alias("key"))

    rule_shapes = from_json(
        lit(str([list(shape) for shape in shapes])), "array<array<int>>"
    )
    url_shape = array(size(split("host", r"\.")), length("path"))
    candidates = let(
        url_shape,
        lambda url: F.filter(
            rule_shapes, lambda rule: (rule[0] <= url[0]) & (rule[1] <= url[1])
        ),
    )
    return sort_array(transform(candidates, build_sortable_key), asc=False)["key"]


def _lower_ascii(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)
