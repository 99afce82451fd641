"""Mix sources to target weights by weighted sampling without replacement (Efraimidis and Spirakis, 2006).

Each source gets a word budget and is first repeated for as many full epochs as fit. For the remaining fractional
epoch, every document gets an exponentially distributed sort key divided by its quality weight, and documents are
selected in key order until their cumulative size reaches the budget.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    greatest,
    least,
    length,
    lit,
    log,
    monotonically_increasing_id,
    nanvl,
    pmod,
    regexp_count,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from caretally.llm.text import WORD_PATTERN, text_or_empty
from caretally.operators.running import with_preceding_totals
from caretally.workspace import keeps_only_result, materialize

MIN_QUALITY = 1e-9

_HASH_RANGE = 2**52
# Slices vary in size, so keep them small enough that each task gets several, up to the cap on the number of slices.
_ROWS_PER_SLICE = 16


def round_robin_weights(*weights: float) -> Column:
    """Assign `weights` to sources round-robin, in order of source name."""
    return lit([float(weight) for weight in weights])[col("source_rank") % len(weights)]


def prose_weight() -> Column:
    """Return a cheap quality weight that is near 1 for prose and drops steeply with the ratio of digits and symbols."""
    text = text_or_empty()
    non_letter_count = regexp_count(text, lit(r"[^\p{L}\s]"))
    return F.pow(1 - non_letter_count / (length(text) + 1), 4)


def mix_sources(
    docs: DataFrame,
    source_weight: Column,
    quality: Column,
    share: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Compute how many copies of each document to include so that the sources match their target weights.

    Returns one row per input row: the `keep` columns, `size`, `source_size`, `target`, `taken` and `copies`.

    Sizes are in words. The total budget is `share` times the total word count, split across sources in proportion to
    `source_weight`, an expression over `source` and `source_rank` (zero-based, in code point order). Each target is
    capped at `max_epochs` times its source's size, and the excess is redistributed to the other sources. A document is
    included whole, `copies` times, so a source's `taken` words differ from its target by at most half of one document.
    `quality` is an expression over the columns of `docs`.

    Null text is treated as empty, with size 0. A null source forms its own group and ranks last. A source without a
    positive weight gets no budget, and a document without a positive quality is sampled last. Sort keys are drawn from
    a hash of only `seed`, `doc_id` (which may be null) and the full text, so reruns are reproducible. Duplicate rows
    tie, and as many are selected as the budget allows. Empty input gives an empty result.
    """
    uniform_hash = (
        pmod(xxhash64(lit(seed), "doc_id", "text"), lit(_HASH_RANGE)) + 0.5
    ) / _HASH_RANGE
    weight = greatest(nanvl(quality.cast("double"), lit(0.0)), lit(MIN_QUALITY))
    source = col("source").cast("string")
    keyed_docs = docs.select(
        struct(*keep).alias("row"),
        struct(
            source.isNull().alias("is_null"), coalesce(source, lit("")).alias("name")
        ).alias("origin"),
        regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("bigint").alias("size"),
        struct(
            (-log(uniform_hash) / weight).alias("key"),
            monotonically_increasing_id().alias("tie"),
        ).alias("turn"),
    )
    keyed_docs = materialize(keyed_docs, "draws")
    plan = _plan_sources(keyed_docs.drop("row"), source_weight, share, max_epochs)
    copies = col("epochs") + when(col("turn") <= col("last_turn"), 1).otherwise(0)
    # The plan has one row per source and a known size, so Spark broadcasts it unless there are very many sources.
    return keyed_docs.join(plan, "origin").select(
        "row.*",
        "size",
        "source_size",
        "target",
        (copies * col("size")).alias("taken"),
        copies.alias("copies"),
    )


@keeps_only_result
def _plan_sources(
    drawn: DataFrame, source_weight: Column, share: float, max_epochs: float
) -> DataFrame:
    """Return each source's size, target, full `epochs`, and cutoff sort key (`last_turn`) for the fractional epoch."""
    sizes = drawn.groupBy("origin").agg(
        F.sum("size").alias("source_size"), lit(1).alias("one")
    )
    ranked = with_preceding_totals(
        materialize(sizes, "sources"), [], ["origin"], sums=["one"]
    ).withColumns(
        {
            "source": when(~col("origin.is_null"), col("origin.name")),
            "source_rank": col("one_before"),
        }
    )
    weighted = ranked.select(
        "origin",
        "source_size",
        greatest(nanvl(source_weight.cast("double"), lit(0.0)), lit(0.0)).alias(
            "weight"
        ),
        (col("source_size") * float(max_epochs)).alias("limit"),
    )
    sources = materialize(weighted, "source-weights")
    target = least(col("limit"), col("weight") * _allocate_word_budget(sources, share))
    epochs = zeroifnull(floor(try_divide(target, col("source_size"))))
    budgets = sources.select(
        "origin", "source_size", target.alias("target"), epochs.alias("epochs")
    )

    # Large sources are range-partitioned into slices by sort key, so no task sorts an entire source.
    running_totals = with_preceding_totals(
        drawn, ["origin"], ["turn"], sums=["size"], slice_rows=_ROWS_PER_SLICE
    )
    remainders = budgets.selectExpr(
        "origin AS owner", "target - epochs * source_size AS remainder"
    )
    # A null-safe join avoids filter pushdown into the running totals, so their two branches can reuse one shuffle.
    within_budget = col("origin").eqNullSafe(col("owner")) & (
        col("size_before") + col("size") / 2 < col("remainder")
    )
    selected = running_totals.join(remainders, within_budget)
    cutoffs = selected.groupBy(col("owner").alias("origin")).agg(
        F.max("turn").alias("last_turn")
    )
    return budgets.join(cutoffs, "origin", "left")


def _allocate_word_budget(sources: DataFrame, share: float) -> float:
    """Return the word budget per unit of source weight.

    Splits the budget by weight and redistributes the excess from capped sources until no more reach their cap.
    """
    words_per_weight = 0.0
    while True:
        is_capped = col("weight") * words_per_weight > col("limit")
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, col("limit"))),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or (
                next_words_per_weight := (share * total_words - (capped_words or 0))
                / uncapped_weight
            )
            <= words_per_weight
        ):
            return words_per_weight
        words_per_weight = next_words_per_weight
