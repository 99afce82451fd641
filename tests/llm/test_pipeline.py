"""Test pipeline stages individually and end to end, and all queries on edge-case and empty tables.

All credentials are fake.
"""

from __future__ import annotations

import inspect
from collections import Counter
from random import Random

import pytest

import corpus_pipeline
from caretally.llm import queries
from caretally.llm.recipes import DOCUMENT_COLUMNS, read_table
from caretally.workspace import map_concurrently, materialize
from tests.llm.support import create_documents_df, generate_text, write_corpus
from tests.support import rows_of

QUERIES = [
    obj
    for obj in vars(queries).values()
    if inspect.isfunction(obj) and obj.__module__ == queries.__name__
]
EDGE_CASE_DOCUMENTS = [
    (None, None, None, None, None),
    (None, generate_text(Random(18), 60), "aa", None, 5),
    (1, "", "aa", "", 0),
    (2, generate_text(Random(19), 40_000) + " password=not-a-secret", "bb", "s", None),
    *[(3, generate_text(Random(20), 60, "bb"), "bb", "s", 7)] * 3,
]


@pytest.fixture(scope="module")
def odd_corpus(spark, tmp_path_factory) -> str:
    return write_corpus(
        spark,
        tmp_path_factory.mktemp("odd-corpus"),
        documents=EDGE_CASE_DOCUMENTS,
        labels=[
            (None, 1, 1),
            (1, None, None),
            (2, 1, 0),
            (3, 1, 1),
            (3, 0, 0),
            (3, 1, 1),
            (99, 1, 1),
        ],
        embeddings=[(None, [1.0]), (0, [1.0]), (0, [1.0]), (1, [2.0]), (20, None)],
        pages=[(None, None), (1, ""), (1, "")],
    )


def keep_first_chunks(df):
    """Keep only the first chunk of each document, since packing splits long documents across rows."""
    return df.filter("start = 0") if "start" in df.columns else df


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    random = Random(21)
    texts = [generate_text(random, 150) for _ in range(40)]
    texts[5] += " password=not-a-secret"
    texts += [
        texts[0],
        texts[1] + " and more",
        "too short",
        generate_text(random, 150).replace(" ", "### "),
    ]
    rows = [
        (i, text, "aa", f"source{i % 3}", len(text)) for i, text in enumerate(texts)
    ]
    folder = write_corpus(
        spark, tmp_path, documents=rows, labels=[(i, 1, 0) for i in range(20)]
    )

    outputs = [read_table(spark, folder, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(materialize(stage(spark, outputs[-1], folder), "stage"))
    filtered, deduplicated, redacted, mixed = map(rows_of, outputs[1:5])
    assert all(
        output.dtypes == outputs[0].select(*DOCUMENT_COLUMNS).dtypes
        for output in outputs[1:5]
    )
    assert (filtered, deduplicated) == (rows[:42], rows[:40])
    redacted_text = texts[5].replace("not-a-secret", "[REDACTED]")
    assert redacted == [
        *rows[:5],
        (5, redacted_text, "aa", "source2", len(redacted_text)),
        *rows[6:40],
    ]
    assert (
        set(mixed) <= set(redacted)
        and max(Counter(mixed).values()) == 2
        and abs(len(mixed) - 60) <= 1
    )
    assert rows_of(outputs[5].filter("start = 0"), "doc_id") == [
        row[:1] for row in mixed
    ]

    def count_tokens_per_doc(pieces_df):
        return rows_of(pieces_df.groupBy("doc_id").sum("length"))

    assert count_tokens_per_doc(
        corpus_pipeline.run(spark, folder)
    ) == count_tokens_per_doc(outputs[5])


def test_all_stages_handle_edge_case_rows(spark, odd_corpus):
    def collect_doc_ids(stage) -> list:
        result_df = keep_first_chunks(
            stage(spark, create_documents_df(spark, EDGE_CASE_DOCUMENTS), odd_corpus)
        )
        return [doc_id for (doc_id,) in rows_of(result_df, "doc_id")]

    filtered, deduplicated, redacted, mixed, packed = map_concurrently(
        spark, collect_doc_ids, dict(corpus_pipeline.STAGES).values()
    )
    assert filtered == [None, 2, 3, 3, 3]
    assert deduplicated == [None, 1, 2, 3]
    assert redacted == packed == [None, None, 1, 2, 3, 3, 3]
    assert {None, 2, 3} <= set(mixed)


def test_all_queries_handle_edge_case_rows(spark, odd_corpus):
    def count_rows(query) -> int:
        return len(keep_first_chunks(query(spark, odd_corpus)).collect())

    row_counts = dict(zip(QUERIES, map_concurrently(spark, count_rows, QUERIES)))
    expected_overrides = {queries.nearest_neighbours: 1, queries.url_verdicts: 3}
    assert (
        row_counts
        == dict.fromkeys(QUERIES, len(EDGE_CASE_DOCUMENTS)) | expected_overrides
    )
