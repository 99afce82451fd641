from __future__ import annotations

import math
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from caretally.llm import queries
from caretally.llm.crowds import cliques, connected_clusters
from caretally.llm.minhash import (
    SimilarityConfig,
    lowest_connected,
    to_signature_matrix,
)
from caretally.llm.near_duplicates import drop_near_duplicates, similarity_join
from caretally.llm.recipes import read_table
from tests.llm.support import create_documents_df, generate_text, split_words
from tests.support import rows_of, get_sample_folder


def reference_join(rows: list[tuple]) -> list[tuple]:
    """Compute the expected similarity join by brute force, comparing unhashed word shingles for all pairs."""
    tokenized_texts = [split_words(text) for _, text in rows]
    shingles = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        for words in tokenized_texts
    ]
    clusters = [{i} for i in range(len(rows))]
    link_counts = [0] * len(rows)
    copy_counts = [0] * len(rows)
    for a, b in combinations(range(len(rows)), 2):
        if 5 * min(len(shingles[a]), len(shingles[b])) < 4 * max(
            len(shingles[a]), len(shingles[b])
        ):
            continue
        if 9 * len(shingles[a] & shingles[b]) >= 4 * (
            len(shingles[a]) + len(shingles[b])
        ):
            for member in (merged := clusters[a] | clusters[b]):
                clusters[member] = merged
            for member in (a, b):
                link_counts[member] += 1
                copy_counts[member] += shingles[a] == shingles[b]
    cluster_ids = [
        min({rows[member][0] for member in members} - {None}, default=None)
        for members in clusters
    ]
    return sorted(
        zip([row[0] for row in rows], cluster_ids, link_counts, copy_counts), key=repr
    )


def apply_random_edits(random: Random, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[random.randrange(len(words))] = f"typo{random.random()}"
    return " ".join(words)


@pytest.fixture(scope="module")
def odd_rows() -> list[tuple]:
    random = Random(6)
    base_text = generate_text(random, 120)
    prefix = generate_text(random, 70)
    long_text = generate_text(random, 60_000)
    edit_chain = [generate_text(random, 100)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(random, edit_chain[-1], 1))
    unique_words = [f"w{i}" for i in range(104)]
    texts = [
        *(
            apply_random_edits(random, base_text, random.randrange(4))
            for _ in range(70)
        ),
        *(
            f"{prefix} {generate_text(random, random.randrange(2, 40))}"
            for _ in range(30)
        ),
        *edit_chain,
        # Jaccard similarity to the first text is exactly 0.8 for the second and just below 0.8 for the third.
        *(
            " ".join(words)
            for words in (unique_words, unique_words[:84], unique_words[21:])
        ),
        *(
            long_text,
            apply_random_edits(random, long_text, 200),
            long_text[: len(long_text) // 2],
        ),
        *(None, "", " \n", "a b", "a\tb", "b a", "A b"),
    ]
    random.shuffle(texts)
    return [
        *enumerate(texts),
        (None, base_text),
        (None, "no id at all"),
        (3, "an id used twice"),
        *[(900, "same row")] * 3,
    ]


@pytest.mark.parametrize("block_nodes", [7, 400])
def test_similarity_join_matches_brute_force_for_any_block_size(
    spark, odd_rows, block_nodes
):
    joined_df = similarity_join(
        create_documents_df(spark, odd_rows), block_nodes=block_nodes
    )
    assert sorted(rows_of(joined_df), key=repr) == reference_join(odd_rows)


@pytest.mark.parametrize("block_nodes", [7, 400])
def test_drop_near_duplicates_keeps_one_row_per_cluster(spark, odd_rows, block_nodes):
    indexed_rows = [(i, text) for i, (_, text) in enumerate(odd_rows)]
    expected = [
        odd_rows[first_index]
        for first_index in {
            class_id for _, class_id, _, _ in reference_join(indexed_rows)
        }
    ]
    deduplicated_df = drop_near_duplicates(
        create_documents_df(spark, odd_rows), block_nodes=block_nodes
    )
    assert sorted(rows_of(deduplicated_df), key=repr) == sorted(expected, key=repr)


def test_similarity_join_finds_all_links_in_dense_clusters_with_outliers_and_duplicates(
    spark,
):
    random = Random(21)
    base_text = generate_text(random, 250)
    originals = [
        base_text,
        apply_random_edits(random, base_text, 4),
        generate_text(random, 150),
    ]
    texts = [
        apply_random_edits(random, text, random.choice([0, 1, 1, 1, 2, 3, 6]))
        for text in originals
        for _ in range(200)
    ]
    rows = list(enumerate([*texts, *random.choices(texts, k=60)]))
    assert sorted(
        rows_of(similarity_join(create_documents_df(spark, rows), block_nodes=40)),
        key=repr,
    ) == reference_join(rows)


def create_candidate_group_df(spark, texts: list[str], num_blocks: int):
    config = SimilarityConfig()
    signatures = map(config.signature, config.shingle_sets(pa.array(texts)))
    rows = [
        (i, *row, 0, num_blocks, i * num_blocks / len(texts))
        for i, row in enumerate(zip(texts, signatures))
    ]
    schema = "node bigint, text string, signature binary, bucket bigint, sides bigint, position double"
    return spark.createDataFrame(rows, schema)


def test_clique_radius_is_exactly_half_the_distance_threshold(spark):
    unique_words = [f"w{i}" for i in range(104)]
    # The clique centre has 100 shingles; the last two texts contain 90 and 89 of them.
    texts = [
        *(" ".join([*unique_words, f"tail{i}"]) for i in range(28)),
        " ".join(unique_words[:94]),
        " ".join(unique_words[11:]),
    ]
    assert rows_of(
        cliques(create_candidate_group_df(spark, texts, 3), SimilarityConfig())
    ) == [(i, 0) for i in range(29)]


def test_connected_clusters_groups_loosely_similar_texts_and_excludes_unrelated_text(
    spark,
):
    random = Random(22)
    original = generate_text(random, 100)
    texts = [
        *(apply_random_edits(random, original, 1) for _ in range(200)),
        generate_text(random, 100),
    ]
    nodes, labels = zip(
        *rows_of(
            connected_clusters(
                create_candidate_group_df(spark, texts, 5), SimilarityConfig()
            )
        )
    )
    assert nodes == tuple(range(200)) and len(set(labels)) == 1


def test_near_duplicate_query_matches_brute_force(spark):
    folder = get_sample_folder("sf0.01")
    expected = reference_join(
        rows_of(read_table(spark, folder, "documents"), "doc_id", "text")
    )
    assert (
        sorted(rows_of(queries.near_duplicate_classes(spark, folder)), key=repr)
        == expected
    )


def test_posterior_matches_beta_tail_probability():
    grid = (np.arange(100_000) + 0.5) / 100_000
    for num_matches, num_compared in [(0, 4), (20, 32), (26, 32), (110, 128)]:
        likelihood = grid**num_matches * (1 - grid) ** (num_compared - num_matches)
        tail_probability = likelihood[grid >= 0.8].sum() / likelihood.sum()
        assert SimilarityConfig().posteriors(num_compared)[
            num_matches
        ] == pytest.approx(tail_probability)


@pytest.mark.parametrize(("shared", "survivors"), [(40, 0), (80, 500)])
def test_signatures_estimate_jaccard_and_pruning_drops_only_dissimilar_pairs(
    shared, survivors
):
    config = SimilarityConfig()
    num_exclusive = (100 - shared) // 2
    unions = np.random.default_rng(7).integers(0, 2**64, (500, 100), np.uint64)
    shingle_sets = [*unions[:, num_exclusive:], *unions[:, :-num_exclusive]]
    signatures = to_signature_matrix(
        pa.array([config.signature(shingles) for shingles in shingle_sets])
    )
    match_counts = (signatures[:500] == signatures[500:]).sum(axis=1)
    jaccard = shared / 100
    assert match_counts.mean() == pytest.approx(128 * jaccard, rel=0.02)
    assert match_counts.std() == pytest.approx(
        math.sqrt(128 * jaccard * (1 - jaccard)), rel=0.1
    )
    assert (
        len(config.prune(signatures, (np.arange(500), np.arange(500, 1000)))[0])
        == survivors
    )


def test_lowest_connected_labels_transitively_connected_rows():
    path = np.random.default_rng(8).permutation(np.arange(2, 200))
    assert lowest_connected(200, (path[:-1], path[1:])).tolist() == [0, 1, *[2] * 198]
