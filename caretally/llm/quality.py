"""Filter documents by similarity to a trusted corpus, using only built-in Spark functions.

Two multinomial models over hashed unigrams and bigrams are fitted, one on trusted texts and one on the full raw corpus
(Xie et al., 2023, "Data selection for language models via importance resampling"). A document's score is its mean
log-likelihood ratio per n-gram. Text similar to the trusted corpus scores near 0 regardless of corpus size, while text
whose n-grams are common only in the raw corpus scores much lower. Texts are deduplicated before fitting. Scoring needs
no shuffle, and fitting shuffles only the texts that may be duplicates.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrays_zip,
    broadcast,
    col,
    concat,
    concat_ws,
    count_if,
    crc32,
    explode,
    flatten,
    get,
    greatest,
    least,
    length,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from caretally.llm.text import WORD_PATTERN, let, text_or_empty, words
from caretally.workspace import materialize, scratch_scope

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOL_PATTERN = r"[#*$%&|<>]"

DEDUP_SLOTS = 2**22
"""Maximum number of hash slots broadcast to avoid shuffling unique texts. Does not affect results."""

# Punctuation runs are separate tokens and case is preserved, because both are strong quality signals.
_TOKEN_PATTERN = r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]+"
_BIGRAM_HASH_MULTIPLIER = 40_503
_POSITION_RANGE = 2**31
_UNITS_PER_NAT = 1_000


@dataclass(frozen=True)
class LikelihoodRatioModel:
    """Per-bucket log(trusted probability / raw probability), stored as integer thousandths so that sums are exact."""

    weights: tuple[int, ...]

    def score(self, text: Column) -> Column:
        """Return the mean log-likelihood ratio of the text's n-grams in nats, or 0 if it has none."""
        # One string that Catalyst constant-folds into an array is far cheaper to plan than thousands of literals.
        weights = split(lit(",".join(map(str, self.weights))), ",").cast(
            "array<bigint>"
        )

        def mean_log_ratio(ngrams: Column) -> Column:
            total = aggregate(
                ngrams, lit(0).cast("bigint"), lambda acc, bucket: acc + weights[bucket]
            )
            return total / greatest(size(ngrams), lit(1)) / _UNITS_PER_NAT

        return let(hashed_ngrams(text, len(self.weights)), mean_log_ratio)


@scratch_scope()
def fit_likelihood_ratio(
    trusted: DataFrame, raw: DataFrame, buckets: int = 16_384, prior_count: float = 5.0
) -> LikelihoodRatioModel:
    """Fit the model from n-gram counts over `text` in both inputs. Only one row per bucket is collected to the driver.

    A bucket's ratio is its trusted count divided by the count expected at the raw rate. `prior_count` is added to both,
    smoothing the weights of rare buckets towards 0. If either input has no text, all weights are 0.
    """
    texts_df = deduplicate_texts(trusted).withColumn("is_trusted", lit(True))
    texts_df = texts_df.union(
        deduplicate_texts(raw).withColumn("is_trusted", lit(False))
    )
    counts = (
        texts_df.select(
            "is_trusted", explode(hashed_ngrams(col("text"), buckets)).alias("bucket")
        )
        .groupBy("bucket")
        .agg(
            count_if("is_trusted").alias("trusted"),
            count_if(~col("is_trusted")).alias("raw"),
        )
        .collect()
    )
    weights = [0] * buckets
    if raw_total := sum(row.raw for row in counts):
        scale = sum(row.trusted for row in counts) / raw_total
        for row in counts:
            ratio = (row.trusted + prior_count) / (row.raw * scale + prior_count)
            weights[row.bucket] = round(_UNITS_PER_NAT * math.log(ratio))
    return LikelihoodRatioModel(tuple(weights))


def score_quality(
    docs: DataFrame,
    model: LikelihoodRatioModel,
    min_score: float = -0.3,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return one row per input row with the `keep` columns, text quality metrics and a `kept` flag.

    - `n_words`, `word_chars` (code points in words) and `n_symbols`.
    - `n_dup_lines`: non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: words covered by any word trigram that occurs more than once.
    - `base_failed`: fewer than 50 words, or more than half of them repeated.
    - `log_ratio`, and `kept`: true if no base rule failed and the ratio is at least `min_score` (inclusive).

    Null text is treated as empty and fails the base rules. Texts are processed in full, in O(n log n) time. Null and
    duplicate ids pass through, and identical texts get identical results. Empty input gives an empty result.
    """
    tokenized_df = docs.select(struct(*keep).alias("row"), text_or_empty()).withColumn(
        "words", words("text")
    )
    tokenized_df = tokenized_df.withColumn(
        "windows", _sorted_window_hashes(col("words"))
    )
    non_blank_lines = F.filter(
        split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    metrics_df = tokenized_df.select(
        "row",
        size("words").cast("bigint").alias("n_words"),
        length(concat_ws("", "words")).cast("bigint").alias("word_chars"),
        regexp_count("text", lit(SYMBOL_PATTERN)).cast("bigint").alias("n_symbols"),
        let(non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines)))
        .cast("bigint")
        .alias("n_dup_lines"),
        _count_repeated_words(col("words"), col("windows"))
        .cast("bigint")
        .alias("n_repeat_words"),
        model.score(col("text")).alias("log_ratio"),
    )
    base_failed = (col("n_words") < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    )
    return metrics_df.select(
        "row.*",
        *["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"],
        base_failed.alias("base_failed"),
        (~base_failed & (col("log_ratio") >= min_score)).alias("kept"),
        "log_ratio",
    )


def hashed_ngrams(text: Column, buckets: int) -> Column:
    """Return the hash bucket of every unigram and bigram. The last token is paired with an end-of-text marker."""
    token_hashes = transform(
        regexp_extract_all(text, lit(_TOKEN_PATTERN), 0),
        lambda token: crc32(token.cast("binary")),
    )

    def to_ngram_buckets(hashes: Column) -> Column:
        bigrams = transform(
            hashes,
            lambda h, i: (h * _BIGRAM_HASH_MULTIPLIER + zeroifnull(get(hashes, i + 1)))
            % buckets,
        )
        return concat(transform(hashes, lambda h: h % buckets), bigrams)

    return let(token_hashes, to_ngram_buckets)


def deduplicate_texts(df: DataFrame, num_slots: int = DEDUP_SLOTS) -> DataFrame:
    """Return distinct `text` values, treating null as empty. Heavily duplicated text would otherwise score as low quality.

    Hashes identify the slots that contain duplicates, and only the texts in those slots are shuffled and compared.
    """
    texts_df = df.select(text_or_empty())
    slot = pmod(col("hash"), lit(num_slots)).alias("slot")
    hashed_df = texts_df.withColumn("hash", xxhash64("text"))
    duplicate_slots_df = (
        hashed_df.groupBy("hash")
        .count()
        .filter(col("count") > 1)
        .select(slot)
        .distinct()
    )
    slotted_df = hashed_df.select("text", slot)
    duplicate_slots_df = broadcast(materialize(duplicate_slots_df, "copied-slots"))
    deduplicated_df = slotted_df.join(
        duplicate_slots_df, "slot", "left_semi"
    ).distinct()
    return (
        slotted_df.join(duplicate_slots_df, "slot", "left_anti")
        .union(deduplicated_df)
        .drop("slot")
    )


def _sorted_window_hashes(text_words: Column) -> Column:
    """Pack each three-word window's hash (high bits) and position (low bits), and sort to group equal hashes."""
    num_windows = greatest(size(text_words) - 2, lit(0))
    windows = arrays_zip(
        *[F.slice(text_words, start, num_windows) for start in (1, 2, 3)]
    )
    return sort_array(
        transform(
            windows,
            lambda window, pos: F.hash(window).cast("bigint") * _POSITION_RANGE + pos,
        )
    )


def _count_repeated_words(text_words: Column, windows: Column) -> Column:
    """Count the words covered by repeated windows. Only the few windows that share a hash are compared as text."""
    indices = sequence(lit(0), size(windows))
    match_indices = F.filter(
        indices, lambda i: get(windows, i + 1) - get(windows, i) < _POSITION_RANGE
    )
    candidates = array_distinct(
        flatten(transform(match_indices, lambda i: array(windows[i], windows[i + 1])))
    )

    def decode_window(window: Column) -> Column:
        pos = pmod(window, lit(_POSITION_RANGE)).cast("int")
        return struct(
            concat_ws(" ", *[text_words[pos + offset] for offset in range(3)]).alias(
                "text"
            ),
            pos.alias("at"),
        )

    def find_duplicate_positions(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return (window["text"] == get(sorted_windows, i - 1)["text"]) | (
                window["text"] == get(sorted_windows, i + 1)["text"]
            )

        return sort_array(F.filter(sorted_windows, is_duplicate)["at"])

    def count_covered_words(positions: Column) -> Column:
        new_word_counts = transform(
            positions, lambda pos, i: least(pos - get(positions, i - 1), lit(3))
        )
        return aggregate(new_word_counts, lit(0), lambda acc, count: acc + count)

    return let(
        let(sort_array(transform(candidates, decode_window)), find_duplicate_positions),
        count_covered_words,
    )
