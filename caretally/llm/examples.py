"""Deterministic, size-limited stratified samples of labelled rows for training the classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, create_map, lit, pmod, xxhash64

from caretally.llm.text import text_or_empty
from caretally.workspace import materialize

MAX_LABELS = 1_000

_HASH_RANGE = 2**40
_OVERSAMPLING_FACTOR = 1.25


def sample_per_label(df: DataFrame, max_per_label: int) -> DataFrame:
    """Sample at most `max_per_label` distinct rows for each non-null `label`, selected by row hash.

    A pre-filter in the scan keeps only slightly more rows than needed, so a frequent label is never shuffled in full.
    """
    labelled = df.filter(col("label").isNotNull())
    counts = labelled.groupBy("label").count().limit(MAX_LABELS + 1).collect()
    if len(counts) > MAX_LABELS:
        raise ValueError(f"There are more than {MAX_LABELS} different labels.")
    if not counts:
        return labelled
    fractions = create_map(
        *[
            lit(x)
            for label, count in counts
            for x in (label, _OVERSAMPLING_FACTOR * max_per_label / count)
        ]
    )
    uniform_hash = pmod(xxhash64(*df.columns), lit(_HASH_RANGE)) / _HASH_RANGE
    sampled = labelled.filter(uniform_hash < fractions[col("label")]).distinct()
    row_number = F.row_number().over(
        Window.partitionBy("label").orderBy(uniform_hash, *df.columns)
    )
    return (
        sampled.withColumn("_place", row_number)
        .filter(col("_place") <= max_per_label)
        .drop("_place")
    )


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_per_label: int
) -> DataFrame:
    """Return the distinct `text` and `label` of up to `max_per_label` documents per label in `labels` (doc_id, label)."""
    sampled_labels = sample_per_label(
        labels.select("doc_id", "label").dropna(), max_per_label
    )
    texts = docs.select("doc_id", text_or_empty()).join(
        broadcast(sampled_labels), "doc_id"
    )
    return materialize(texts.select("text", "label").distinct(), "labelled-texts")
