"""Corpus table access and operator settings shared by the queries and the corpus pipeline."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from caretally.llm.examples import sample_labelled_texts
from caretally.llm.mixing import mix_sources, prose_weight, round_robin_weights
from caretally.llm.packing import pack_sequences
from caretally.llm.quality import fit_likelihood_ratio, score_quality
from caretally.sources.store import Store
from caretally.workspace import create_scratch_folder, scratch_scope

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

EXAMPLES_PER_LABEL = 20_000
"""Maximum number of documents per label used to fit the toxicity lexicon and the trusted multinomial."""

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def is_held_out() -> Column:
    """Flag a deterministic 25% holdout split whose labels are excluded from training. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def create_scan_ledger(spark: SparkSession) -> Store:
    """Create an empty secret scan ledger in shared scratch space. Recurring jobs should use a persistent directory."""
    return Store(spark, create_scratch_folder(spark, "secret-ledger"))


def score_quality_from_labels(
    docs: DataFrame, data_dir: str, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Score `docs` using the documents labelled high quality in `data_dir` as the trusted corpus."""
    documents, labels = (
        read_table(docs.sparkSession, data_dir, name)
        for name in ("documents", "labels")
    )
    high_quality_df = labels.select("doc_id", col("quality").alias("label")).filter(
        col("label") == 1
    )
    with scratch_scope():
        model = fit_likelihood_ratio(
            sample_labelled_texts(documents, high_quality_df, EXAMPLES_PER_LABEL), docs
        )
    return score_quality(docs, model, keep=keep)


def mix_documents(docs: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Build a mix 1.5 times the corpus size, with round-robin source weights of 5, 2 and 1 and at most two epochs each."""
    return mix_sources(
        docs,
        round_robin_weights(5, 2, 1),
        prose_weight(),
        share=1.5,
        max_epochs=2,
        keep=keep,
    )


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into 2,048-token sequences. `tokenizer_dir` defaults to the TOKENIZER_DIR environment variable."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return pack_sequences(docs, tokenizer_path, END_ID, by_word=True)
