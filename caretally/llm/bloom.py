"""Bloom filter cascade for exact membership tests over a known key universe, using a few bits per listed key.

The first level contains the listed keys. The second contains the first level's false positives among the other keys of
the universe, the third contains the listed keys that match the second, and so on until a level has no false positives
(Larisch et al., 2017). A key is listed if it matches an odd number of levels before its first miss.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, bit_or

from caretally.llm.text import lengths_to_offsets
from caretally.workspace import materialize, scratch_scope

MAX_CASCADE_BYTES = 256 << 20
"""Maximum broadcast size, enough for about 100 million listed keys."""

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class _LevelLayout:
    """Maps keys to positions in one level's bit array, which is stored as 64-bit words."""

    depth: int
    words: int
    probes: int

    def bits(self, hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the word index and bit mask of every key, once per hash probe."""
        for probe in range(self.probes):
            probe_hashes = hashes[:, 0] + hashes[:, 1] * np.uint64(
                self.depth * 256 + probe
            )
            for _ in range(2):
                probe_hashes = (probe_hashes ^ (probe_hashes >> 32)) * _HASH_MULTIPLIER
            yield ((probe_hashes >> 8) % self.words).astype(np.int64), np.uint64(1) << (
                probe_hashes >> 58
            )


@dataclass(frozen=True)
class BloomCascade:
    levels: Sequence[tuple[_LevelLayout, Broadcast]]

    @property
    def size_in_bytes(self) -> int:
        return sum(8 * layout.words for layout, _ in self.levels)

    def contains(self, keys: Column) -> Column:
        """Return whether each key in a non-null array is listed. Results are exact only for keys in the universe."""
        levels = tuple(self.levels)

        @arrow_udf("array<boolean>")
        def is_listed(key_arrays: pa.Array) -> pa.Array:
            encoded = key_arrays.flatten().dictionary_encode()
            hashes = _hash_keys(encoded.dictionary)
            is_member, candidates = np.zeros(len(hashes), bool), np.arange(len(hashes))
            for layout, bit_array in levels:
                candidates = candidates[
                    np.all(
                        [
                            bit_array.value[word_idx] & mask
                            for word_idx, mask in layout.bits(hashes[candidates])
                        ],
                        0,
                    )
                ]
                is_member[candidates] ^= True
            offsets = lengths_to_offsets(pc.list_value_length(key_arrays).to_numpy())
            return pa.ListArray.from_arrays(
                offsets, is_member[encoded.indices.to_numpy()]
            )

        return is_listed(keys)


@scratch_scope()
def build_cascade(
    listed: DataFrame,
    universe: DataFrame,
    error_rate: float = 1 / 16,
    max_bytes: int = MAX_CASCADE_BYTES,
) -> BloomCascade:
    """Build a cascade that distinguishes the `key` values in `listed` from all other `key` values in `universe`.

    Null keys are ignored, keys are deduplicated, and either input may be empty. Keys stay on the executors; only the
    bit arrays are collected, after their size is checked against `max_bytes`. Each level's false positive rate is at
    most `error_rate`, and is lowered if the next level would otherwise be larger than the current one.
    """
    sc = listed.sparkSession.sparkContext
    include_df = materialize(listed.select("key").dropna().distinct(), "listed-keys")
    exclude_df = materialize(
        universe.select("key").dropna().distinct().join(include_df, "key", "left_anti"),
        "other-keys",
    )
    levels, exclude_count = [], exclude_df.count()
    while include_count := include_df.count():
        num_probes = math.ceil(
            -math.log2(min(error_rate, include_count / (exclude_count + 1)))
        )
        layout = _LevelLayout(
            len(levels),
            math.ceil(include_count * num_probes / math.log(2) / 64),
            num_probes,
        )
        if BloomCascade(levels).size_in_bytes + 8 * layout.words > max_bytes:
            raise ValueError(
                f"The cascade needs more than {max_bytes} bytes. Split the list or raise max_bytes."
            )
        levels.append((layout, sc.broadcast(_build_level_bits(include_df, layout))))
        false_positives_df = exclude_df.filter(
            BloomCascade(levels[-1:]).contains(array("key"))[0]
        )
        include_df, exclude_df, exclude_count = (
            materialize(false_positives_df, "false-positives"),
            include_df,
            include_count,
        )
    return BloomCascade(levels)


def _build_level_bits(keys_df: DataFrame, layout: _LevelLayout) -> np.ndarray:
    def compute_bit_masks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for word_idx, mask in layout.bits(_hash_keys(batch["key"])):
                yield pa.record_batch({"word": word_idx, "mask": mask.view(np.int64)})

    masks_df = keys_df.mapInArrow(compute_bit_masks, "word bigint, mask bigint")
    merged_masks = masks_df.groupBy("word").agg(bit_or("mask").alias("mask")).toArrow()
    bit_array = np.zeros(layout.words, np.uint64)
    bit_array[merged_masks["word"].to_numpy()] = (
        merged_masks["mask"].to_numpy().view(np.uint64)
    )
    return bit_array


def _hash_keys(keys: pa.Array) -> np.ndarray:
    digests = b"".join(map(xxhash.xxh3_128_digest, keys.cast(pa.binary()).to_pylist()))
    return np.frombuffer(digests, "<u8").reshape(-1, 2)
