"""Queries that run each corpus operator on its full input table in a data directory.

The directory contains `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality, toxic), `embeddings`
(vec_id, embedding) and `pages` (page_id, url), each as `<name>.parquet`. See each operator for edge case handling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from caretally.llm import recipes
from caretally.llm.cross_entropy import cross_entropy_difference
from caretally.llm.examples import sample_labelled_texts
from caretally.llm.language import fit_languages, identify_languages
from caretally.llm.near_duplicates import similarity_join
from caretally.llm.neighbours import build_index, search_index
from caretally.llm.packing import explode_pieces
from caretally.llm.recipes import is_held_out, read_table
from caretally.llm.toxicity import learn_lexicon, score_toxicity
from caretally.llm.url_filter import ALLOW, BLOCK, RULE_SCHEMA, apply_url_rules
from caretally.operators.rows import create_small_df
from caretally.workspace import scratch_scope

TOXICITY_THRESHOLD = 0.3
QUERY_SAMPLE_INTERVAL = 20
# Each rule is (host, path, verdict).
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a lexicon learned from the training split's labels."""
    docs = read_table(spark, data_dir, "documents")
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(~is_held_out())
        .select("doc_id", col("toxic").alias("label"))
    )
    with scratch_scope():
        lexicon = learn_lexicon(
            sample_labelled_texts(docs, labels, recipes.EXAMPLES_PER_LABEL)
        )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(docs, lexicon).select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted, "n_hits"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and link count, at Jaccard similarity 0.8 on five-word shingles."""
    return similarity_join(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model fitted on the training split."""
    docs = read_table(spark, data_dir, "documents")
    predictions_df = identify_languages(
        docs, fit_languages(docs.filter(~is_held_out()))
    )
    return predictions_df.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def cross_entropy_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document by cross-entropy difference. Lower means closer to the high-quality set than to the corpus."""
    high_quality_df = read_table(spark, data_dir, "labels").filter(col("quality") == 1)
    return cross_entropy_difference(
        read_table(spark, data_dir, "documents"), high_quality_df
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 20 nearest neighbours, by inner product, of each one whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return search_index(
        build_index(vectors), vectors.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed sequences, with a checksum of its token ids."""
    return explode_pieces(
        recipes.pack_documents(read_table(spark, data_dir, "documents"))
    ).drop("ids")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return recipes.mix_documents(read_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow or block verdict and the matching rule from `URL_RULES`. Unmatched pages are allowed."""
    return apply_url_rules(
        read_table(spark, data_dir, "pages"),
        create_small_df(spark, URL_RULES, RULE_SCHEMA),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality filter."""
    return recipes.score_quality_from_labels(
        read_table(spark, data_dir, "documents"), data_dir
    )
