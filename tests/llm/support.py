"""Helpers for building small test corpora. All text is generated from random syllables."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Sequence
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from caretally.operators.rows import create_small_df

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>",
    "pages": "page_id bigint, url string",
}
SYLLABLES = {
    "aa": ["th", "er", "on", "an", "ing", "ed", "wh", "ly", "st", "ou"],
    "bb": ["sch", "ein", "ung", "ver", "ä", "ch", "keit", "en", "zu", "ß"],
    "cc": ["ко", "ни", "ста", "ра", "ов", "ть", "пре", "ло", "ый", "же"],
}
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    *(
        "row",
        "key",
        "words",
        "label",
        "score",
        "size",
        "blob",
        "spans",
        "rules",
        "holder",
        "node",
        "block",
        "shard",
    ),
    *(
        "kept",
        "origin",
        "turn",
        "copies",
        "target",
        "keys",
        "host",
        "path",
        "verdict",
        "rank",
        "prompt",
        "place",
    ),
    *(
        "count",
        "first",
        "bytes",
        "toxic",
        "held_out",
        "dimensions",
        "example_id",
        "n_words",
        "_place",
    ),
)
PYTHON_OPERATORS = re.compile("Python|Pandas|Arrow")


def generate_text(rng: Random, num_words: int, language: str = "aa") -> str:
    syllables = SYLLABLES[language]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def table(
    spark: SparkSession, name: str, rows: Iterable[Sequence], num_partitions: int = 3
) -> DataFrame:
    """Create a partitioned DataFrame from null-padded rows, with extra columns to expose name collisions."""
    num_columns = len(SCHEMAS[name].split(","))
    padded_df = create_small_df(
        spark,
        [[*row, *[None] * (num_columns - len(row))] for row in rows],
        SCHEMAS[name],
    )
    extra_columns = {
        column: lit("extra")
        for column in CONFLICTING_COLUMN_NAMES
        if column not in padded_df.columns
    }
    return padded_df.coalesce(num_partitions).withColumns(extra_columns)


def create_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], num_partitions: int = 3
) -> DataFrame:
    return table(spark, "documents", rows, num_partitions)


def write_corpus(
    spark: SparkSession, folder: Path, **tables: Iterable[Sequence]
) -> str:
    """Write the corpus tables to `folder` as Parquet. Omitted tables are written empty."""
    for name in SCHEMAS:
        table(spark, name, tables.get(name, [])).write.parquet(
            str(folder / f"{name}.parquet")
        )
    return str(folder)


def run_corpus_sql(query: str, folder: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(folder) / f"{name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(query).to_arrow_table()


def get_tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
