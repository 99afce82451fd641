from __future__ import annotations

from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import col, lit, pmod, when

from caretally.llm import queries
from caretally.llm.mixing import mix_sources, prose_weight, round_robin_weights
from caretally.llm.recipes import read_table
from tests.llm.support import create_documents_df, split_words
from tests.support import rows_of, get_sample_folder


def reference_targets(sizes: Counter) -> dict:
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, budget, capped = (
        dict(zip(sources, [5, 2, 1] * len(sources))),
        1.5 * sizes.total(),
        {},
    )
    while True:
        uncapped = [source for source in sources if source not in capped]
        budget_per_weight = (budget - sum(capped.values())) / sum(
            map(weights.get, uncapped)
        )
        shares = {source: budget_per_weight * weights[source] for source in uncapped}
        if not (
            newly_capped := {
                source: 2 * sizes[source]
                for source in uncapped
                if shares[source] > 2 * sizes[source]
            }
        ):
            return shares | capped
        capped |= newly_capped


def assert_mix_matches(input_rows: list[tuple], mixed_rows: list[tuple]) -> None:
    """Assert that the mix meets the reference targets. Inputs are (source, text); mixed rows are (source, size, source_size, target, taken)."""
    assert Counter(row[:2] for row in mixed_rows) == Counter(
        (source, len(split_words(text))) for source, text in input_rows
    )
    sizes = Counter()
    for source, size, *_ in mixed_rows:
        sizes[source] += size
    for source, target in reference_targets(sizes).items():
        source_rows = [row[1:] for row in mixed_rows if row[0] == source]
        epochs = target // max(sizes[source], 1)
        for size, source_size, actual_target, taken in source_rows:
            assert (source_size, actual_target) == (
                sizes[source],
                pytest.approx(target),
            )
            assert taken in (epochs * size, (epochs + 1) * size) and taken <= 2 * size
        assert (
            abs(sum(row[3] for row in source_rows) - target)
            <= max(row[0] for row in source_rows) / 2
        )


def test_meets_targets_with_edge_cases_and_skew_regardless_of_partitioning(spark):
    rng = Random(17)
    sources = ["hot"] * 6 + [
        None,
        "",
        "Z",
        "a",
        "é",
        "\N{GRINNING FACE}",
        "\N{REPLACEMENT CHARACTER}",
    ]
    rows = [
        (i, "w " * rng.randrange(40), None, rng.choice(sources)) for i in range(8_000)
    ]
    rows += [(None, None, None, "wordless"), (1, "w " * 50_000, None, "hot")]
    rows += [(2, "the same row", None, "same")] * 900

    def build_mix(rows, num_partitions):
        docs = create_documents_df(spark, rows, num_partitions)
        return mix_sources(
            docs,
            round_robin_weights(5, 2, 1),
            prose_weight(),
            1.5,
            keep=["source", "doc_id"],
        )

    mix_df = build_mix(rows, 3)
    assert_mix_matches(
        [(row[3], row[1]) for row in rows], rows_of(mix_df.drop("doc_id", "copies"))
    )
    assert rows_of(mix_df) == rows_of(build_mix(rows[::-1], 1))


def test_fractional_epoch_uses_quality_weighted_sampling(spark):
    docs = create_documents_df(
        spark,
        [(i, "word", None, "only") for i in range(9_000)]
        + [(-1, "word", None, "unwanted")],
    )
    quality = lit([3.0, 1.0, float("nan")])[pmod("doc_id", lit(3))]
    mix_df = mix_sources(docs, when(col("source") == "only", 1), quality, share=4 / 3)
    upsampled_counts = Counter(
        doc_id % 3
        for doc_id, copies in rows_of(mix_df, "doc_id", "copies")
        if copies == 2
    )
    # Tripling a document's weight cubes its probability of not being sampled.
    assert 1 - upsampled_counts[0] / 3_000 == pytest.approx(
        (1 - upsampled_counts[1] / 3_000) ** 3, abs=0.04
    )
    assert (upsampled_counts[2], upsampled_counts.total()) == (0, 3_001)
    assert rows_of(mix_df.filter("copies = 0"), "doc_id") == [(-1,)]


def test_query_meets_every_source_target(spark):
    folder = get_sample_folder("sf0.01")
    docs = read_table(spark, folder, "documents")
    mix_df = queries.source_mix(spark, folder).join(docs, "doc_id")
    mixed_rows = rows_of(mix_df, "source", "size", "source_size", "target", "taken")
    assert_mix_matches(rows_of(docs, "source", "text"), mixed_rows)
