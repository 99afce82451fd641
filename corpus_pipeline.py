"""Pipeline from raw documents to packed training sequences: filter, deduplicate, redact, mix and pack.

Each stage takes a session, the previous stage's output, and the data folder. All but the last return only the
columns of `documents`. Every stage handles nulls in any column, empty and very long texts and duplicate rows,
and returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_repeat, col, explode, length, lit, zeroifnull

from caretally.llm import recipes
from caretally.llm.near_duplicates import drop_near_duplicates
from caretally.llm.packing import explode_pieces
from caretally.llm.recipes import DOCUMENT_COLUMNS
from caretally.llm.secret_scan import redact_secrets
from caretally.operators.rows import filter_without_pushdown
from caretally.workspace import keeps_only_result


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including all those with null or empty text."""
    scored_df = recipes.score_quality_from_labels(docs, sf_dir, DOCUMENT_COLUMNS)
    return filter_without_pushdown(scored_df, col("kept")).select(*DOCUMENT_COLUMNS)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact duplicates, near duplicates and repeated rows, keeping each group's lowest ID (nulls last)."""
    return drop_near_duplicates(docs, keep=DOCUMENT_COLUMNS)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and adjust `n_chars` by the change in text length. No rows are dropped."""
    text_length = zeroifnull(length("text"))
    original_df = docs.select(*DOCUMENT_COLUMNS, text_length.alias("length_before"))
    redacted_df = redact_secrets(original_df, recipes.create_scan_ledger(spark))
    return redacted_df.withColumn(
        "n_chars", col("n_chars") + text_length - col("length_before")
    ).select(*DOCUMENT_COLUMNS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source mix, emitting each zero, one or two times with its original ID."""
    mix_df = recipes.mix_documents(docs, DOCUMENT_COLUMNS)
    exploded_copies = explode(array_repeat(lit(0), col("copies").cast("int")))
    return mix_df.withColumn("copy", exploded_copies).select(*DOCUMENT_COLUMNS)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per piece, with its token `ids` and sequence position. `example_id` distinguishes repeats."""
    return explode_pieces(recipes.pack_documents(docs))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("jaccard_join", keep_one_of_each_group),
    ("secret_scan", remove_secrets),
    ("source_mixing", mix_to_weights),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each stage's output as Parquet to shared scratch storage."""
    return _stage_output(spark, sf_dir, len(STAGES) - 1)


@keeps_only_result
def _stage_output(spark: SparkSession, sf_dir: str, nth: int) -> DataFrame:
    """Run stage `nth`, building its input in the same scratch scope so it is deleted once the output is written."""
    docs = (
        _stage_output(spark, sf_dir, nth - 1)
        if nth
        else recipes.read_table(spark, sf_dir, "documents")
    )
    return STAGES[nth][1](spark, docs, sf_dir)
