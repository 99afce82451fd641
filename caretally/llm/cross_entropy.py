"""Score documents by cross-entropy difference (Moore and Lewis, 2010).

A target n-gram model is trained on the target documents and a background model on all documents. Both use the same
vocabulary, order and smoothing, and the background counts are scaled to the size of the target corpus. A document's
score is its mean per-token loss under the target model minus its mean per-token loss under the background model.

The vocabulary and n-gram counts grow with the corpus, so they are never capped, collected or broadcast. Documents are
encoded in *blocks*. Each block pre-aggregates its word counts and shuffles them to hash-partitioned *shards*, so even
the most frequent word produces only one entry per block. Each shard sums the counts and returns the word ids to every
requesting block. N-grams of those ids are then shuffled the same way, and the shards return their global counts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    monotonically_increasing_id,
    posexplode,
    when,
)

from caretally.llm.text import (
    BLOCK_BYTES,
    MAX_WORD_BYTES,
    document_id,
    lengths_to_offsets,
    split_words,
    iter_text_blocks,
    text_or_empty,
)
from caretally.llm.varint import pack, unpack
from caretally.session import get_shuffle_partitions
from caretally.workspace import keeps_only_result, materialize

ENTRIES_PER_SHARD = 2_000_000
"""Approximate maximum number of words or n-grams per shard; the shard count scales with the corpus."""

_NO_WORD = 0
_BOUNDARY = 1
_UNKNOWN = 2
_FIRST_WORD = 3
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BLOCK_DOCS_SCHEMA = "doc_ids array<bigint>, lengths array<bigint>"
_COUNTS_SCHEMA = "block bigint, shard bigint, background binary, target binary"
_SCORES_SCHEMA = "doc_id bigint, in_target boolean, n_tokens bigint, target_loss double, background_loss double"


@keeps_only_result
def cross_entropy_difference(
    docs: DataFrame,
    target: DataFrame,
    order: int = 2,
    prior_weight: float = 1_000.0,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return `doc_id`, `in_target`, `n_tokens`, `target_loss`, `background_loss` and `score` for each input row.

    `target` contains the `doc_id`s of the target documents. Losses are in nats per token, and a lower score means more
    similar to the target. Each text is tokenized into words plus an end-of-sequence (EOS) token. The vocabulary is all
    words that occur at least twice; both models map other words to the unknown token. Each order is smoothed towards
    the next lower order with `prior_weight` pseudo-counts, and unigrams use add-one smoothing. Scoring is
    leave-one-out: a token's own occurrence is excluded from the counts used to predict it.

    Null text is treated as empty and has only the EOS token. Texts are never truncated. A null id is never in the
    target, duplicate rows are all counted, and target ids are deduplicated. If there are no target documents, all
    scores are 0. Empty input returns an empty result.
    """
    blocks_df = _token_blocks(docs.select(document_id(), text_or_empty()), block_bytes)
    vocabulary_size = blocks_df.agg(F.sum("n_known")).first()[0] or 0

    block_docs_df = blocks_df.select(
        "block", posexplode(arrays_zip("doc_ids", "lengths")).alias("place", "member")
    )
    target_ids_df = target.select(col("doc_id").alias("target_id")).distinct()
    block_stats_df = (
        block_docs_df.join(
            target_ids_df, col("member.doc_ids") == col("target_id"), "left"
        )
        .groupBy("block")
        .agg(
            collect_list(when(col("target_id").isNotNull(), col("place"))).alias(
                "target_places"
            ),
            F.sum(when(col("target_id").isNotNull(), col("member.lengths"))).alias(
                "target_tokens"
            ),
            F.sum("member.lengths").alias("all_tokens"),
        )
    )
    block_stats_df = materialize(block_stats_df, "target-places")
    target_tokens, all_tokens = (
        n or 0
        for n in block_stats_df.agg(F.sum("target_tokens"), F.sum("all_tokens")).first()
    )
    num_shards = _get_num_shards(docs.sparkSession, order * all_tokens)
    models = _NgramModels(
        order, num_shards, vocabulary_size + 2, target_tokens, all_tokens, prior_weight
    )

    blocks_df = blocks_df.join(block_stats_df.select("block", "target_places"), "block")
    requests_df = blocks_df.mapInArrow(
        models.request, f"{_COUNTS_SCHEMA}, ngrams binary"
    )
    responses_df = requests_df.groupBy("shard").applyInArrow(
        lambda requests: _sum_shard_counts(requests, order), _COUNTS_SCHEMA
    )
    cogrouped = blocks_df.groupBy("block").cogroup(responses_df.groupBy("block"))
    losses_df = cogrouped.applyInArrow(
        lambda block, totals: models.score(block, totals), _SCORES_SCHEMA
    )
    return losses_df.withColumn("score", col("target_loss") - col("background_loss"))


def _get_num_shards(spark: SparkSession, num_entries: int) -> int:
    return max(4 * get_shuffle_partitions(spark), num_entries // ENTRIES_PER_SHARD)


@keeps_only_result
def _token_blocks(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Return one row per `block` of documents, with their `doc_ids`, `lengths` in tokens and concatenated `tokens`.

    Summing `n_known` over all blocks gives the vocabulary size.
    """
    tokenized_df = texts.mapInArrow(
        lambda batches: map(_tokenize_block, iter_text_blocks(batches, block_bytes)),
        f"{_BLOCK_DOCS_SCHEMA}, codes binary, words binary, uses binary, n_words bigint",
    )
    blocks_df = materialize(
        tokenized_df.withColumn("block", monotonically_increasing_id()), "word-blocks"
    )
    num_shards = _get_num_shards(
        texts.sparkSession, blocks_df.agg(F.sum("n_words")).first()[0] or 0
    )
    requests_df = (
        blocks_df.filter(col("n_words") > 0)
        .select("block", "words", "uses")
        .mapInArrow(
            lambda batches: (
                _build_id_requests(row, num_shards) for row in _iter_rows(batches)
            ),
            "block bigint, shard bigint, words binary, uses binary",
        )
    )
    responses_df = requests_df.groupBy("shard").applyInArrow(
        lambda requests: _assign_word_ids(requests, num_shards),
        "block bigint, shard bigint, ids binary, n_known bigint",
    )
    cogrouped = (
        blocks_df.select("block", "doc_ids", "lengths", "codes")
        .groupBy("block")
        .cogroup(responses_df.groupBy("block"))
    )
    return cogrouped.applyInArrow(
        _encode_block,
        f"block bigint, {_BLOCK_DOCS_SCHEMA}, tokens binary, n_known bigint",
    )


def _tokenize_block(block: pa.RecordBatch) -> pa.RecordBatch:
    """Dictionary-encode a block as one row: distinct `words`, their counts (`uses`) and `codes` indexing into `words`.

    Words are sorted by checksum. Each shard covers a checksum range, so its words form a contiguous slice.
    """
    words = split_words(block["text"])
    distinct_words = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
    # Hash long words to bound the shard size. Words never contain tabs, so the prefix avoids collisions with them.
    for i in np.flatnonzero(
        pc.binary_length(words.distinct).to_numpy() > MAX_WORD_BYTES
    ):
        distinct_words[i] = b"\t" + sha256(distinct_words[i]).hexdigest().encode()
    checksum_order = np.argsort(_compute_checksums(distinct_words), kind="stable")
    codes = np.argsort(checksum_order)[words.codes]
    doc_columns = {"doc_ids": block["doc_id"], "lengths": np.diff(words.offsets) + 1}
    list_columns = {
        name: pa.ListArray.from_arrays([0, len(block)], values)
        for name, values in doc_columns.items()
    }
    packed_columns = {
        "codes": _pack_single_row(codes),
        "words": [b" ".join(distinct_words[checksum_order])],
        "uses": _pack_single_row(np.bincount(codes)),
    }
    return pa.record_batch(
        {**list_columns, **packed_columns, "n_words": [len(distinct_words)]}
    )


def _build_id_requests(row: pa.RecordBatch, num_shards: int) -> pa.RecordBatch:
    """Partition a block's `words` and their counts (`uses`) into one request row per shard."""
    words = row["words"][0].as_py().split(b" ")
    shard_ids, shard_starts = np.unique(
        _compute_checksums(words) * num_shards >> 32, return_index=True
    )
    offsets = np.append(shard_starts, len(words))
    shard_words = [b" ".join(words[start:stop]) for start, stop in pairwise(offsets)]
    packed_columns = {
        "words": shard_words,
        "uses": pack(unpack(row["uses"])[0], offsets),
    }
    return pa.record_batch(
        {
            "block": pa.repeat(row["block"][0], len(shard_ids)),
            "shard": shard_ids,
            **packed_columns,
        }
    )


def _assign_word_ids(requests: pa.Table, num_shards: int) -> pa.Table:
    """Map each block's words in one shard to `ids`. Only the lowest block id carries the shard's `n_known` count.

    Ids are interleaved across shards, so no coordination is needed. Frequent words get low ids, which give shorter
    varints. Ties are broken lexicographically, so ids are deterministic across task retries.
    """
    words = (
        pc.split_pattern(requests["words"].combine_chunks(), " ")
        .flatten()
        .dictionary_encode()
    )
    word_indices, (counts, offsets) = words.indices.to_numpy(), unpack(requests["uses"])
    totals = np.bincount(word_indices, counts)
    word_counts = pa.table({"uses": totals, "word": words.dictionary})
    ranking = pc.sort_indices(
        word_counts, [("uses", "descending"), ("word", "ascending")]
    ).to_numpy()
    vocabulary_indices = ranking[totals[ranking] > 1]
    ids = np.full(len(totals), _UNKNOWN)
    ids[vocabulary_indices] = (
        _FIRST_WORD
        + np.arange(len(vocabulary_indices)) * num_shards
        + requests["shard"][0].as_py()
    )
    block_ids = requests["block"].to_numpy()
    n_known = np.where(block_ids == block_ids.min(), len(vocabulary_indices), 0)
    return pa.table(
        {
            "block": block_ids,
            "shard": requests["shard"],
            "ids": pack(ids[word_indices], offsets),
            "n_known": n_known,
        }
    )


def _encode_block(row: pa.Table, answers: pa.Table) -> pa.Table:
    """Map a block's local codes to the global word ids from the shards, appending an EOS token to each text."""
    ids = unpack(answers.sort_by("shard")["ids"])[0]
    codes = unpack(row["codes"])[0]
    tokens = np.insert(
        ids[codes], np.cumsum(row["lengths"][0].values.to_numpy() - 1), _BOUNDARY
    )
    passthrough_columns = {name: row[name] for name in ("block", "doc_ids", "lengths")}
    return pa.table(
        {
            **passthrough_columns,
            "tokens": _pack_single_row(tokens),
            "n_known": [answers["n_known"].to_numpy().sum()],
        }
    )


def _compute_checksums(words: Iterable[bytes]) -> np.ndarray:
    return np.fromiter(map(crc32, words), np.int64)


def _pack_single_row(values: np.ndarray) -> pa.Array:
    return pack(values, np.array([0, len(values)]))


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(i, 1) for batch in batches for i in range(len(batch)))


def _dense_rank(first_column: np.ndarray, *other_columns: np.ndarray) -> np.ndarray:
    """Return each row's zero-based dense rank, ordering by any number of columns."""
    key = first_column
    for column in other_columns:
        radix = int(column.max()) + 1
        if (int(key.max()) + 1) * radix > np.iinfo(np.int64).max:
            key = _dense_rank(key)
        key = key * radix + column
    return np.unique(key, return_inverse=True)[1]


class _NgramBlock:
    """A block's distinct n-grams, sorted by shard, with the index of the n-gram ending at each token for each order.

    An n-gram is a row of `order` token ids in reverse order. Lower-order n-grams are padded with `_NO_WORD`.
    """

    def __init__(self, row: pa.Table | pa.RecordBatch, order: int, num_shards: int):
        self.lengths = row["lengths"][0].values.to_numpy()
        self.starts = lengths_to_offsets(self.lengths)[:-1]
        self.in_target = np.isin(
            np.arange(len(self.lengths)), row["target_places"][0].values.to_numpy()
        )
        self.token_in_target = np.repeat(self.in_target, self.lengths)
        tokens = unpack(row["tokens"])[0]
        ids = np.full((order, order, len(tokens)), _NO_WORD)
        for lag in range(order):
            ids[lag, lag:] = tokens
            tokens = np.roll(tokens, 1)
            tokens[self.starts] = _BOUNDARY
        columns, hashes = ids.reshape(order, -1), 0
        for column in columns:
            hashes = (hashes + column.view(np.uint64)) * _HASH_MULTIPLIER
        shard_ids = (hashes >> 32).view(np.int64) % num_shards
        ngram_indices = _dense_rank(shard_ids, *columns)
        unique_indices = np.empty(ngram_indices.max() + 1, np.int64)
        unique_indices[ngram_indices] = np.arange(len(ngram_indices))
        self.shard = shard_ids[unique_indices]
        self.ngrams = columns.T[unique_indices]
        self.ngram_at = ngram_indices.reshape(order, -1)


@dataclass(frozen=True)
class _NgramModels:
    order: int
    shards: int
    token_types: int
    target_tokens: int
    all_tokens: int
    prior_weight: float

    def request(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield one row per block and shard with the sorted `ngrams` (first id delta-encoded) and their local counts."""
        for row in _iter_rows(batches):
            block = _NgramBlock(row, self.order, self.shards)
            shard_starts = np.flatnonzero(np.diff(block.shard, prepend=-1))
            deltas = np.diff(block.ngrams[:, 0], prepend=0)
            deltas[shard_starts] = block.ngrams[shard_starts, 0]
            counts = {
                "background": np.bincount(block.ngram_at.ravel()),
                "target": np.bincount(
                    block.ngram_at[:, block.token_in_target].ravel(),
                    minlength=len(deltas),
                ),
            }
            offsets = np.append(shard_starts, len(deltas))
            packed_columns = {
                name: pack(values, offsets) for name, values in counts.items()
            }
            packed_columns["ngrams"] = pack(
                np.column_stack([deltas, block.ngrams[:, 1:]]).ravel(),
                offsets * self.order,
            )
            block_ids = pa.repeat(row["block"][0], len(shard_starts))
            yield pa.record_batch(
                {
                    "block": block_ids,
                    "shard": block.shard[shard_starts],
                    **packed_columns,
                }
            )

    def score(self, row: pa.Table, answers: pa.Table) -> pa.Table:
        block = _NgramBlock(row, self.order, self.shards)
        answers = answers.sort_by("shard")
        target_loss = self._losses(
            block,
            unpack(answers["target"])[0],
            self.target_tokens,
            block.token_in_target,
        )
        background_loss = self._losses(
            block, unpack(answers["background"])[0], self.all_tokens, 1
        )
        doc_columns = {
            "doc_id": row["doc_ids"][0].values,
            "in_target": block.in_target,
            "n_tokens": block.lengths,
        }
        return pa.table(
            {
                **doc_columns,
                "target_loss": target_loss,
                "background_loss": background_loss,
            }
        )

    def _losses(
        self,
        block: _NgramBlock,
        counts: np.ndarray,
        num_tokens: int,
        self_count: np.ndarray | int,
    ) -> np.ndarray:
        """Return each document's mean leave-one-out loss. `self_count` is each token's contribution to `counts`."""
        scale = self.target_tokens / max(num_tokens, 1)
        ngram_counts = counts[block.ngram_at[0]]
        num_docs = ngram_counts[-1]
        probability = ((ngram_counts - self_count) * scale + 1) / (
            (num_tokens - self_count) * scale + self.token_types
        )
        for ngram_indices in block.ngram_at[1:]:
            context_counts = np.roll(ngram_counts, 1)
            ngram_counts = counts[ngram_indices]
            context_counts[block.starts] = num_docs
            smoothed_counts = (
                ngram_counts - self_count
            ) * scale + self.prior_weight * probability
            probability = smoothed_counts / (
                (context_counts - self_count) * scale + self.prior_weight
            )
        return -np.add.reduceat(np.log(probability), block.starts) / block.lengths


def _sum_shard_counts(requests: pa.Table, order: int) -> pa.Table:
    """Replace each block's local n-gram counts in one shard with the totals across all blocks."""
    values, offsets = unpack(requests["ngrams"])
    (deltas, *context_ids), offsets = values.reshape(-1, order).T, offsets // order
    prefix_sums = lengths_to_offsets(deltas)
    ngram_indices = _dense_rank(
        prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets)),
        *context_ids,
    )
    totals = {
        name: np.bincount(ngram_indices, unpack(requests[name])[0]).astype(np.int64)
        for name in ("background", "target")
    }
    packed_columns = {
        name: pack(total[ngram_indices], offsets) for name, total in totals.items()
    }
    return pa.table(
        {"block": requests["block"], "shard": requests["shard"], **packed_columns}
    )
