"""Exact edit-distance self-join that avoids an all-pairs comparison within each block.

Distinct texts are joined on signatures that any two similar texts must share, and edit distance is
computed only for those candidate pairs. There are two kinds of signature:

- Segments (Li, Deng, Wang and Feng, "Pass-Join", 2011). If a text is split into k + 1 segments, k edits
  leave at least one unchanged. This yields about a dozen signatures per text, but some, such as a
  common first name, are shared by many texts.
- Deletion variants. Two texts within k edits become equal once up to k characters are deleted from
  each. This yields a hundred or more signatures per text, but only near-identical texts share one.

Segment signatures are the default; texts that share a hot segment fall back to deletion variants. This
bounds the work per text regardless of block size, with no false negatives.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    length,
    levenshtein,
    lit,
    monotonically_increasing_id,
    overlay,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from caretally.operators.keys import filter_to_batch_keys
from caretally.session import get_shuffle_partitions
from caretally.workspace import materialize

LARGE_BLOCK_THRESHOLD = 256
"""Deletion variants are cheaper when more than this many texts in a block share a segment. Results are unaffected."""

TILE_ROWS = 1_000
"""Rows with the same text are salted into tiles of about this size, so no single task generates all their pairs."""


def find_similar_pairs(
    df: DataFrame,
    id_col: str,
    block_cols: Sequence[str],
    text_col: str,
    max_edits: int,
    skew_threshold: int = LARGE_BLOCK_THRESHOLD,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return row pairs (`id_a` < `id_b`) in the same block with a text edit `distance` of at most `max_edits`."""
    # Most blocks contain a single row, so filter those out before generating signatures.
    multi_row_blocks = materialize(
        df.groupBy(*block_cols).count().filter(col("count") > 1), "shared-blocks"
    )
    df = materialize(
        filter_to_batch_keys(df, multi_row_blocks, block_cols), "block-members"
    )
    text_counts = df.groupBy(*block_cols, text_col).agg(count("*").alias("copies"))
    indexed = text_counts.withColumns(
        {"text_id": monotonically_increasing_id(), "letters": _char_bitmask(text_col)}
    )
    texts = materialize(indexed, "texts").withColumn(
        "tiles", ceil(col("copies") / tile_rows)
    )
    hashed = texts.select(
        "text_id",
        xxhash64(*block_cols).alias("block"),
        col(text_col).alias("text"),
        "letters",
    )
    self_pairs = texts.filter(col("copies") > 1).select("text_id", "text_id", lit(0))

    def alias_texts(side: str) -> DataFrame:
        return texts.select("text_id", struct(*block_cols), "tiles").toDF(
            f"text_{side}", f"block_{side}", f"tiles_{side}"
        )

    tile_pairs = (
        materialize(
            _find_similar_texts(hashed, max_edits, skew_threshold).union(self_pairs),
            "close-texts",
        )
        .join(alias_texts("a"), "text_a")
        .join(alias_texts("b"), "text_b")
        .filter(col("block_a") == col("block_b"))
        .withColumn("tile_a", explode(sequence(lit(0), col("tiles_a") - 1)))
        .withColumn("tile_b", explode(sequence(lit(0), col("tiles_b") - 1)))
    )
    salted_rows = df.join(texts, [*block_cols, text_col]).select(
        "text_id", pmod(xxhash64(id_col), "tiles"), id_col
    )
    return (
        tile_pairs.join(
            salted_rows.toDF("text_a", "tile_a", "row_a"), ["text_a", "tile_a"]
        )
        .join(salted_rows.toDF("text_b", "tile_b", "row_b"), ["text_b", "tile_b"])
        .filter((col("text_a") != col("text_b")) | (col("row_a") < col("row_b")))
        .selectExpr(
            "least(row_a, row_b) AS id_a",
            "greatest(row_a, row_b) AS id_b",
            "block_a.*",
            "distance",
        )
    )


def _find_similar_texts(
    texts: DataFrame, max_edits: int, skew_threshold: int
) -> DataFrame:
    """Return pairs of distinct texts (`text_a`, `text_b`) within `max_edits` of each other, with their `distance`."""
    probes = _segment_signatures(texts, max_edits)
    segments = probes.filter("is_own")
    hot_keys = materialize(
        segments.groupBy("signature").count().filter(col("count") > skew_threshold),
        "crowded-segments",
    )
    pairs = _verify_candidates(
        _join_on_signature(segments.join(hot_keys, "signature", "left_anti"), probes),
        max_edits,
    )
    if not hot_keys.isEmpty():
        skewed_texts = (
            probes.join(hot_keys, "signature", "left_semi")
            .select(*texts.columns)
            .distinct()
        )
        variants = _deletion_signatures(skewed_texts, max_edits)
        candidates = variants.toDF("signature", "id_a").join(
            variants.toDF("signature", "id_b").hint("merge"), "signature"
        )
        candidates = (
            candidates.filter(col("id_a") < col("id_b"))
            .select("id_a", "id_b")
            .distinct()
        )
        candidates = candidates.join(_alias_join_side(texts, "a"), "id_a").join(
            _alias_join_side(texts, "b"), "id_b"
        )
        pairs = pairs.union(_verify_candidates(candidates, max_edits))
    return pairs.distinct()


def _segment_signatures(texts: DataFrame, max_edits: int) -> DataFrame:
    """Hash each text's segments, plus substrings that could be a segment of a similar text of equal or shorter length."""
    # Some unchanged segment has no more edits on each side than there are segments on that side, which bounds the shift.
    probe_positions = [
        f"{length_diff}, {segment}, {shift}"
        for length_diff in range(max_edits + 1)
        for segment in range(max_edits + 1)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_edits - segment
    ]
    start, end = (
        f"CAST((size - shorter_by) * (segment + {offset}) DIV {max_edits + 1} AS INT)"
        for offset in (0, 1)
    )
    substring_expr = f"substring(text, {start} + shift + 1, {end} - {start})"
    return (
        texts.withColumn("size", length("text"))
        .selectExpr(
            "*",
            f"stack({len(probe_positions)}, {', '.join(probe_positions)}) AS (shorter_by, segment, shift)",
        )
        .withColumn(
            "signature",
            expr(f"xxhash64(block, size - shorter_by, segment, {substring_expr})"),
        )
        .select(
            *texts.columns, "signature", expr("shorter_by = 0 AND shift = 0 AS is_own")
        )
    )


def _deletion_signatures(texts: DataFrame, max_edits: int) -> DataFrame:
    # Each text explodes into a hundred or more rows, so repartition first to spread the work across tasks.
    variants = texts.repartition(
        get_shuffle_partitions(texts.sparkSession), "text_id"
    ).withColumn("start", lit(1))
    for _ in range(max_edits):
        # Deleting left to right, and only the first character of a repeated run, avoids most duplicate variants.
        # The position past the end of the text is a no-op deletion.
        variants = (
            variants.withColumn("at", explode(sequence("start", length("text") + 1)))
            .filter(
                "at = start OR substring(text, at, 1) != substring(text, at - 1, 1)"
            )
            .withColumns(
                {"text": overlay("text", lit(""), "at", 1), "start": col("at")}
            )
        )
    return variants.select(xxhash64("block", "text").alias("signature"), "text_id")


def _join_on_signature(left: DataFrame, right: DataFrame) -> DataFrame:
    # Force a sort-merge join: the planner would broadcast based on the size estimate from before signature expansion.
    return _alias_join_side(left, "a", "signature").join(
        _alias_join_side(right, "b", "signature").hint("merge"), "signature"
    )


def _alias_join_side(texts: DataFrame, side: str, *extra_cols: str) -> DataFrame:
    return texts.selectExpr(
        *extra_cols,
        f"text_id AS id_{side}",
        f"text AS {side}",
        f"letters AS letters_{side}",
    )


def _char_bitmask(text_col: str) -> Column:
    """Encode the set of characters in a text as a 64-bit mask. A single edit flips at most two bits."""
    return expr(
        f"aggregate(split(`{text_col}`, ''), 0L, (bits, letter) -> bits | shiftleft(1L, ascii(letter) % 64))"
    )


def _verify_candidates(candidates: DataFrame, max_edits: int) -> DataFrame:
    passes_prefilter = (
        bit_count(col("letters_a").bitwiseXOR(col("letters_b"))) <= 2 * max_edits
    )
    return (
        candidates.filter(col("id_a") != col("id_b"))
        .select(
            least("id_a", "id_b").alias("text_a"),
            greatest("id_a", "id_b").alias("text_b"),
            when(passes_prefilter, levenshtein("a", "b", max_edits)).alias("distance"),
        )
        .filter(col("distance") >= 0)
    )
