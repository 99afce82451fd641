from __future__ import annotations

import math
from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from caretally.llm import queries
from caretally.llm.cross_entropy import cross_entropy_difference
from caretally.llm.recipes import read_table
from caretally.llm.text import lengths_to_offsets
from caretally.llm.varint import pack, unpack
from tests.llm.support import create_documents_df, generate_text, split_words
from tests.support import rows_of, get_sample_folder

END, UNKNOWN = " end", " unknown"


def reference_scores(
    rows: list[tuple], target_ids: set[int], order: int, prior_weight: float
) -> list[tuple]:
    word_counts = Counter(word for _, text in rows for word in split_words(text))
    vocabulary = {word for word in word_counts if word_counts[word] > 1}
    tokenized_docs = [
        [END] * (order - 1)
        + [w if w in vocabulary else UNKNOWN for w in split_words(text)]
        + [END]
        for _, text in rows
    ]
    ngrams = [
        [
            [tuple(tokens[i - n : i + 1]) for n in range(order)]
            for i in range(order - 1, len(tokens))
        ]
        for tokens in tokenized_docs
    ]
    target_size = sum(
        len(doc_ngrams)
        for (doc_id, _), doc_ngrams in zip(rows, ngrams)
        if doc_id in target_ids
    )

    def compute_losses(train_mask: list[bool]) -> list[float]:
        train_ngrams = [
            ngram
            for in_train, doc_ngrams in zip(train_mask, ngrams)
            if in_train
            for token_ngrams in doc_ngrams
            for ngram in token_ngrams
        ]
        counts = Counter(train_ngrams)
        context_counts = Counter(ngram[:-1] for ngram in train_ngrams)
        scale = target_size / context_counts[()]

        def compute_token_loss(token_ngrams: list[tuple], leave_one_out: bool) -> float:
            p = ((counts[token_ngrams[0]] - leave_one_out) * scale + 1) / (
                (context_counts[()] - leave_one_out) * scale + len(vocabulary) + 2
            )
            for ngram in token_ngrams[1:]:
                p = ((counts[ngram] - leave_one_out) * scale + prior_weight * p) / (
                    (context_counts[ngram[:-1]] - leave_one_out) * scale + prior_weight
                )
            return -math.log(p)

        return [
            sum(
                compute_token_loss(token_ngrams, in_train)
                for token_ngrams in doc_ngrams
            )
            / len(doc_ngrams)
            for in_train, doc_ngrams in zip(train_mask, ngrams)
        ]

    target_mask = [doc_id in target_ids for doc_id, _ in rows]
    loss_pairs = zip(compute_losses(target_mask), compute_losses([True] * len(rows)))
    return [
        (row[0], in_target, len(doc_ngrams), t, b, t - b)
        for row, in_target, doc_ngrams, (t, b) in zip(
            rows, target_mask, ngrams, loss_pairs
        )
    ]


@pytest.mark.parametrize(
    ("order", "block_bytes"), [(1, 1 << 22), (2, 2_000), (3, 500), (6, 2_000)]
)
def test_losses_match_reference_across_orders_and_block_sizes(
    spark, order, block_bytes
):
    rng = Random(12)
    texts = [
        generate_text(rng, rng.randrange(80), "aa" if i % 2 else "bb")
        for i in range(60)
    ]
    rows = [
        (None, texts[1]),
        *enumerate([*texts, None, "", generate_text(rng, 30_000)]),
        *[(70, "same same row")] * 2,
    ]
    target_ids = {*range(1, 30, 2), 60}
    target_df = create_documents_df(
        spark, [(doc_id,) for doc_id in [*target_ids, 1, None, 999]]
    )
    scored_df = cross_entropy_difference(
        create_documents_df(spark, rows),
        target_df,
        order,
        prior_weight=20.0,
        block_bytes=block_bytes,
    )
    assert rows_of(scored_df) == [
        pytest.approx(row) for row in reference_scores(rows, target_ids, order, 20.0)
    ]


def test_large_vocabulary_includes_every_repeated_word(spark):
    rng = Random(5)
    words = [f"twice{i}" for i in range(260_000)] * 2 + [
        f"once{i}" for i in range(1_000)
    ]
    rng.shuffle(words)
    rows = [(i, " ".join(words[i::20])) for i in range(20)]
    scored_df = cross_entropy_difference(
        create_documents_df(spark, rows), create_documents_df(spark, rows[:8])
    )
    assert rows_of(scored_df) == [
        pytest.approx(row) for row in reference_scores(rows, set(range(8)), 2, 1_000.0)
    ]


def test_long_words_get_distinct_vocabulary_entries(spark):
    first_word, second_word, singleton_word = ("é" * 300 + suffix for suffix in "abc")
    rows = [
        (1, f"{first_word} x {first_word} {second_word}"),
        (2, f"{second_word} x {singleton_word}"),
        (3, f"{first_word} y"),
    ]
    scored_df = cross_entropy_difference(
        create_documents_df(spark, rows), create_documents_df(spark, rows[:1])
    )
    assert rows_of(scored_df) == [
        pytest.approx(row) for row in reference_scores(rows, {1}, 2, 1_000.0)
    ]


@pytest.mark.parametrize("texts", [[None, "", " \n"], ["each word", None, "only once"]])
def test_scores_corpus_without_repeated_words(spark, texts):
    rows = list(enumerate(texts))
    scored_df = cross_entropy_difference(
        create_documents_df(spark, rows), create_documents_df(spark, rows[:1])
    )
    assert rows_of(scored_df) == [
        pytest.approx(row) for row in reference_scores(rows, {0}, 2, 1_000.0)
    ]


def test_empty_target_gives_zero_scores(spark):
    scored_df = cross_entropy_difference(
        create_documents_df(spark, [(1, "a b a"), (2, None)]),
        create_documents_df(spark, []),
    )
    assert rows_of(scored_df, "doc_id", "n_tokens", "score") == [
        (1, 4, 0.0),
        (2, 1, 0.0),
    ]


def test_query_ranks_low_quality_documents_last(spark):
    folder = get_sample_folder("sf0.01")
    scored_df = queries.cross_entropy_scores(spark, folder).join(
        read_table(spark, folder, "labels"), "doc_id", "left"
    )
    non_target_rows = rows_of(scored_df.filter("NOT in_target"), "quality", "score")
    low_quality_scores, unlabelled_scores = (
        [score for quality, score in non_target_rows if quality == label]
        for label in (0, None)
    )
    assert np.quantile(low_quality_scores, 0.05) > np.quantile(unlabelled_scores, 0.7)


@given(st.lists(st.lists(st.integers(0, 2**63 - 1) | st.integers(0, 300))))
def test_varint_pack_unpack_round_trip(sequences):
    values = np.array(sum(sequences, []), np.int64)
    offsets = lengths_to_offsets(np.array([len(sequence) for sequence in sequences]))
    assert [array.tolist() for array in unpack(pack(values, offsets))] == [
        values.tolist(),
        offsets.tolist(),
    ]
