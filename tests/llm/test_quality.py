from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from random import Random

import pytest

from caretally.llm import queries, reference_sql
from caretally.llm.quality import (
    LikelihoodRatioModel,
    deduplicate_texts,
    fit_likelihood_ratio,
    score_quality,
)
from caretally.llm.recipes import read_table
from tests.llm.support import (
    PYTHON_OPERATORS,
    create_documents_df,
    physical_plan,
    generate_text,
    run_corpus_sql,
    split_words,
)
from tests.support import diff_results, rows_of, get_sample_folder

MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
NEUTRAL_MODEL = LikelihoodRatioModel((0,) * 8)


def reference_measures(text: str | None) -> tuple:
    words = split_words(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def reference_buckets(text: str, num_buckets: int) -> list[int]:
    hashes = [zlib.crc32(token.encode()) for token in re.findall(r"\w+|[^\s\w]+", text)]
    return [
        value % num_buckets
        for value in hashes + [a * 40_503 + b for a, b in zip(hashes, [*hashes[1:], 0])]
    ]


def test_metrics_match_reference_on_edge_case_and_long_texts(spark):
    random = Random(1)
    fragments = [
        "a",
        "b",
        "a b",
        " ",
        " ",
        "\n",
        "\n",
        "\r",
        "\t",
        "\x0b",
        "\xa0",
        "#<",
        "\N{GRINNING FACE}",
    ]
    texts = [
        "".join(random.choices(fragments, k=random.randrange(60))) for _ in range(300)
    ]
    texts += [
        None,
        "",
        " \n \n",
        "a a a",
        "a a a a",
        generate_text(random, 150_000),
        "x y " * 100_000,
    ]
    scored_df = score_quality(
        create_documents_df(spark, enumerate(texts)), NEUTRAL_MODEL
    )
    assert rows_of(scored_df, "doc_id", *MEASURES) == [
        (i, *reference_measures(text)) for i, text in enumerate(texts)
    ]


def test_word_count_and_repetition_thresholds_are_inclusive(spark):
    def make_text(num_unique: int, num_repeated: int) -> str:
        repeated_words = [f"r{i}" for i in range(num_repeated // 2)]
        return " ".join(
            [*repeated_words, *(f"u{i}" for i in range(num_unique)), *repeated_words]
        )

    rows = [
        (1, make_text(49, 0)),
        (2, make_text(50, 0)),
        (3, make_text(30, 30)),
        (4, make_text(29, 30)),
        (None, make_text(50, 0)),
    ]
    scored_df = score_quality(
        create_documents_df(spark, [*rows, rows[1]]), NEUTRAL_MODEL, min_score=0.0
    )
    assert rows_of(scored_df, "doc_id", "kept") == [
        (None, True),
        (1, False),
        (2, True),
        (2, True),
        (3, True),
        (4, False),
    ]


def test_scores_are_mean_log_ratios_and_reject_only_noisy_texts(spark):
    random, num_buckets = Random(2), 1_024
    clean_texts = [generate_text(random, random.randint(60, 400)) for _ in range(60)]
    # Synthetic low-quality text: prose with symbols deliberately inserted between words.
    noisy_texts = [
        generate_text(random, 100).replace(" ", noise)
        for noise in ("### ", " | ", "!! ") * 3
    ]
    raw_df = create_documents_df(spark, enumerate(clean_texts + noisy_texts))
    scored_df = score_quality(
        raw_df,
        fit_likelihood_ratio(
            create_documents_df(spark, enumerate(clean_texts[:20])), raw_df, num_buckets
        ),
    )

    trusted_counts = Counter(
        bucket
        for text in clean_texts[:20]
        for bucket in reference_buckets(text, num_buckets)
    )
    raw_counts = Counter(
        bucket
        for text in clean_texts + noisy_texts
        for bucket in reference_buckets(text, num_buckets)
    )
    scale = trusted_counts.total() / raw_counts.total()
    for (doc_id, score, is_kept), text in zip(
        rows_of(scored_df, "doc_id", "log_ratio", "kept"),
        clean_texts + noisy_texts,
        strict=True,
    ):
        log_ratios = [
            math.log((trusted_counts[b] + 5) / (raw_counts[b] * scale + 5))
            for b in reference_buckets(text, num_buckets)
        ]
        assert score == pytest.approx(sum(log_ratios) / len(log_ratios), abs=1e-3)
        assert is_kept == (doc_id < len(clean_texts))
    assert not PYTHON_OPERATORS.search(
        physical_plan(scored_df)
    ) and "Exchange" not in physical_plan(scored_df)


def test_keeps_clean_text_with_many_duplicates(spark):
    random = Random(22)
    clean_texts = [generate_text(random, 200) for _ in range(60)]
    raw_df = create_documents_df(spark, enumerate(clean_texts + clean_texts[-1:] * 300))
    scored_df = score_quality(
        raw_df,
        fit_likelihood_ratio(
            create_documents_df(spark, enumerate(clean_texts[:30])), raw_df
        ),
    )
    assert rows_of(scored_df, "kept") == [(True,)] * 360


def test_deduplicate_texts_is_exact_with_few_slots(spark):
    texts = [f"text {i}" for i in range(40)]
    documents_df = create_documents_df(
        spark, enumerate([*texts, *texts[:5] * 3, None, ""])
    )
    for num_slots in (1, 16):
        assert sorted(rows_of(deduplicate_texts(documents_df, num_slots))) == sorted(
            (text,) for text in ["", *texts]
        )


def test_fit_returns_neutral_model_when_either_input_is_empty(spark):
    non_empty_df = create_documents_df(spark, [(1, "a b c"), (2, None)])
    empty_df = create_documents_df(spark, [])
    assert (
        fit_likelihood_ratio(empty_df, non_empty_df, 8)
        == fit_likelihood_ratio(non_empty_df, empty_df, 8)
        == NEUTRAL_MODEL
    )


def test_quality_query_matches_reference_sql_and_labels(spark):
    folder = get_sample_folder("sf0.01")
    actual = queries.quality_verdicts(spark, folder).toArrow()
    expected = run_corpus_sql(reference_sql.TEXT_METRICS_SQL, folder)
    assert diff_results(actual.select(["doc_id", *MEASURES]), expected) is None
    quality_labels = dict(
        rows_of(read_table(spark, folder, "labels"), "doc_id", "quality")
    )
    for row in actual.to_pylist():
        if row["doc_id"] in quality_labels:
            assert row["kept"] == (
                quality_labels[row["doc_id"]] == 1 and not row["base_failed"]
            )
