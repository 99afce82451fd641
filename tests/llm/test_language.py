from __future__ import annotations

from random import Random

import numpy as np
import pytest

from caretally.llm import queries
from caretally.llm.examples import sample_per_label
from caretally.llm.language import CharNgramHasher, fit_languages, identify_languages
from caretally.llm.recipes import read_table
from tests.llm.support import (
    SYLLABLES,
    create_documents_df,
    physical_plan,
    generate_text,
)
from tests.support import rows_of, get_sample_folder


@pytest.fixture(scope="module")
def examples() -> list[tuple]:
    rng = Random(9)
    return [
        (i, generate_text(rng, rng.randint(5, 80), lang), lang)
        for i, lang in enumerate([*SYLLABLES] * 12)
    ]


@pytest.fixture(scope="module")
def model(spark, examples):
    invalid_examples = [
        (100, None, "zz"),
        (101, "12 !?", "zz"),
        (102, "without a language", None),
        examples[0],
    ]
    return fit_languages(create_documents_df(spark, examples + invalid_examples))


def test_kernel_counts_shared_ngrams_of_every_length():
    def extract_ngrams(text: str) -> set[str]:
        return {
            f" {text} "[start : start + n]
            for n in range(1, 5)
            for start in range(len(text) + 3 - n)
        }

    (features,) = CharNgramHasher().batches(["Banana,bread", "bandana"])
    assert features.sum(axis=1).tolist() == [
        len(extract_ngrams("banana bread")),
        len(extract_ngrams("bandana")),
    ]
    assert (features[0] & features[1]).sum() == len(
        extract_ngrams("banana bread") & extract_ngrams("bandana")
    )


def test_matches_exact_kernel_ridge_regression_when_all_examples_are_landmarks(
    spark, examples, model
):
    rng = Random(10)
    mixed_texts = [
        " ".join(generate_text(rng, rng.randint(1, 30), lang) for lang in SYLLABLES)
        for _ in range(20)
    ]
    features = np.vstack(
        list(CharNgramHasher().batches([text for _, text, _ in examples] + mixed_texts))
    ).astype(float)
    normalized = features / np.linalg.norm(features, axis=1, keepdims=True)
    kernel = normalized @ normalized[: len(examples)].T
    num_examples = len(examples)
    targets = np.array(
        [
            [lang == candidate for candidate in model.languages]
            for _, _, lang in examples
        ],
        float,
    )
    expected_scores = (
        kernel[num_examples:]
        @ np.linalg.solve(kernel[:num_examples] + 0.01 * np.eye(num_examples), targets)
    ).clip(min=0)
    assert rows_of(
        identify_languages(create_documents_df(spark, enumerate(mixed_texts)), model)
    ) == [
        (
            i,
            model.languages[row.argmax()],
            pytest.approx(row.max() / row.sum(), abs=1e-4),
        )
        for i, row in enumerate(expected_scores)
    ]


def test_handles_edge_case_rows_and_does_not_truncate_long_texts(spark, model):
    tail = generate_text(Random(11), 40, "cc")
    rows = [
        (None, tail),
        (1, None),
        (2, ""),
        (2, ""),
        (3, "123 \N{GRINNING FACE}"),
        (4, "0 " * 1_200_000 + tail),
    ]
    predictions_df = identify_languages(create_documents_df(spark, rows), model)
    assert model.languages == ("aa", "bb", "cc")
    assert [lang for _, lang, _ in rows_of(predictions_df)] == [
        "cc",
        "und",
        "und",
        "und",
        "und",
        "cc",
    ]
    assert [score for _, lang, score in rows_of(predictions_df) if lang == "und"] == [
        0.0
    ] * 4
    assert "Exchange" not in physical_plan(predictions_df)


def test_model_without_training_examples_predicts_undetermined(spark):
    docs = create_documents_df(spark, [(1, "some words")])
    assert rows_of(identify_languages(docs, fit_languages(docs))) == [(1, "und", 0.0)]


def test_sample_is_capped_per_label_keeps_rare_labels_and_ignores_partitioning(spark):
    df = spark.range(5_000).selectExpr(
        "id", "CASE WHEN id < 3 THEN 'rare' WHEN id > 10 THEN 'common' END AS label"
    )
    sample = rows_of(sample_per_label(df, 200), "label", "id")
    assert [label for label, _ in sample] == ["common"] * 200 + ["rare"] * 3
    assert sample == rows_of(sample_per_label(df.repartition(3), 200), "label", "id")


def test_query_is_accurate_on_held_out_documents(spark):
    folder = get_sample_folder("sf0.01")
    held_out_df = queries.document_languages(spark, folder).filter("held_out")
    predictions_df = held_out_df.join(read_table(spark, folder, "documents"), "doc_id")
    assert (
        np.mean(
            [
                lang == predicted
                for lang, predicted in rows_of(predictions_df, "lang", "lang_pred")
            ]
        )
        >= 0.99
    )
