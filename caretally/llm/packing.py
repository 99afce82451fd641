"""Pack examples into training sequences using vector bin packing.

Each piece of an example has a three-dimensional size: its token count, one segment, and its loss token count. A
sequence has a limit on each dimension. The dot-product heuristic (Panigrahy et al., 2011) fills one sequence at a time,
choosing among the pieces that fit the one best aligned with the remaining capacity. Each task packs its own partition
in bounded batches, so there is no shuffle and only a task's last sequence can be underfilled for lack of examples.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import count
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    inline,
    lit,
    monotonically_increasing_id,
    substring,
)
from pyspark.sql.pandas.types import from_arrow_schema

from caretally.llm.text import document_id, iter_text_blocks, text_or_empty
from caretally.llm.tokens import TOKEN_ID_DTYPE, TokenEncoder

_PIECE_FIELDS = (
    "doc_id",
    "example_id",
    "doc_tokens",
    "start",
    "length",
    "loss_tokens",
    "offset",
)
_PIECE_TYPE = pa.struct([(name, pa.int64()) for name in _PIECE_FIELDS])
_SEQUENCE_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "input_ids": pa.binary(),
        "pieces": pa.list_(_PIECE_TYPE),
    }
)


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits per sequence. If no whole piece fits a gap of over `max_gap` tokens, one is split to fill it."""

    tokens: int = 2_048
    segments: int = 128
    loss_tokens: int = 2_048
    max_gap: int = 8

    def __post_init__(self) -> None:
        if min(self.tokens, self.segments, self.loss_tokens) < 1:
            raise ValueError("Every limit must be at least 1.")


class Piece(NamedTuple):
    """A slice of an example's token `ids` at `start`. The example's first `prompt_tokens` are masked from the loss."""

    doc_id: int | None
    example_id: int
    doc_tokens: int
    prompt_tokens: int
    start: int
    ids: np.ndarray

    @property
    def sizes(self) -> tuple[int, int, int]:
        return (
            len(self.ids),
            1,
            max(len(self.ids) - max(self.prompt_tokens - self.start, 0), 0),
        )

    def cut(self, length: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[:length]), self._replace(
            start=self.start + length, ids=self.ids[length:]
        )


def pack_sequences(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    limits: SequenceLimits = SequenceLimits(),
    prompt_col: str | None = None,
    pad_id: int = 0,
    by_word: bool = False,
) -> DataFrame:
    """Return one row per sequence: a unique `sequence_id`, its `input_ids` (little-endian 32-bit) and its `pieces`.

    An example is the token ids of `prompt_col`, if given, then those of `text`, then `eos_id`. Every token belongs to
    exactly one piece. A piece records its `doc_id`, `example_id` and `doc_tokens`, its `start` in the example, its
    `length`, its `offset` in the sequence, and its number of trailing `loss_tokens`. Sequences are padded to the
    token limit unless their length is a power of two. For `by_word`, see `TokenEncoder`.

    A null text or prompt is treated as empty, so the example still has its EOS token. Long examples are split, never
    truncated. Rows with null or duplicate ids are separate examples. Ties between pieces are broken by input order.
    Empty input gives an empty result.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, carryover = None, []
        sequence_ids = count(TaskContext.get().partitionId() << 33)
        for block in iter_text_blocks(batches):
            encoder = encoder or TokenEncoder(tokenizer_broadcast.value, by_word)
            *completed, carryover = bin_pack_examples(
                [*carryover, *_tokenize_examples(block, encoder, eos_id)], limits
            )
            yield _to_record_batch(completed, sequence_ids, limits, pad_id)
        if carryover:
            yield _to_record_batch([carryover], sequence_ids, limits, pad_id)

    examples_df = docs.select(
        document_id(),
        monotonically_increasing_id().alias("example_id"),
        (coalesce(prompt_col, lit("")) if prompt_col else lit("")).alias("prompt"),
        text_or_empty(),
    )
    return examples_df.mapInArrow(pack_partition, from_arrow_schema(_SEQUENCE_SCHEMA))


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences to one row per piece, with the piece's token `ids` and their CRC-32 checksum."""
    ids = substring(
        "input_ids",
        col("offset") * TOKEN_ID_DTYPE.itemsize + 1,
        col("length") * TOKEN_ID_DTYPE.itemsize,
    )
    return sequences.select("sequence_id", "input_ids", inline("pieces")).select(
        *[
            "doc_id",
            "start",
            "length",
            crc32(ids).alias("ids_crc32"),
            "doc_tokens",
            "sequence_id",
            "offset",
        ],
        *["example_id", "loss_tokens", ids.alias("ids")],
    )


def bin_pack_examples(
    examples: Iterable[Piece], limits: SequenceLimits
) -> Iterator[list[Piece]]:
    """Pack one batch of examples into sequences."""
    pieces = [piece for example in examples for piece in _split_to_fit(example, limits)]
    capacity = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
    sizes = np.array([piece.sizes for piece in pieces], float).T.copy()
    is_pending = np.ones(len(pieces), bool)
    while is_pending.any():
        remaining, sequence = capacity.copy(), []
        while remaining[0] and remaining[1]:
            fits = is_pending & (sizes[0] <= remaining[0]) & (sizes[2] <= remaining[2])
            if fits.any():
                best_idx = ((remaining / capacity**2) @ sizes * fits).argmax()
                piece, is_pending[best_idx] = pieces[best_idx], False
            else:
                prefix_lengths = (
                    np.minimum(remaining[0], sizes[0] - sizes[2] + remaining[2])
                    * is_pending
                )
                if (
                    prefix_lengths[best_idx := prefix_lengths.argmax()]
                    <= limits.max_gap
                ):
                    break
                piece, pieces[best_idx] = pieces[best_idx].cut(
                    int(prefix_lengths[best_idx])
                )
                sizes[:, best_idx] = pieces[best_idx].sizes
            sequence.append(piece)
            remaining -= piece.sizes
        yield sequence


def _split_to_fit(piece: Piece, limits: SequenceLimits) -> Iterator[Piece]:
    while len(piece.ids):
        num_tokens, _, loss_tokens = piece.sizes
        prefix, piece = piece.cut(
            min(limits.tokens, num_tokens - loss_tokens + limits.loss_tokens)
        )
        yield prefix


def _tokenize_examples(
    block: pa.RecordBatch, encoder: TokenEncoder, eos_id: int
) -> Iterator[Piece]:
    keys = zip(block["doc_id"].to_pylist(), block["example_id"].to_pylist())
    eos = np.array([eos_id], TOKEN_ID_DTYPE)
    for key, prompt_ids, text_ids in zip(
        keys,
        encoder.encode(block["prompt"]),
        encoder.encode(block["text"]),
        strict=True,
    ):
        ids = np.concatenate([prompt_ids, text_ids, eos])
        yield Piece(*key, len(ids), len(prompt_ids), 0, ids)


def _to_record_batch(
    sequences: Sequence[list[Piece]],
    sequence_ids: Iterator[int],
    limits: SequenceLimits,
    pad_id: int,
) -> pa.RecordBatch:
    rows = []
    for sequence, sequence_id in zip(sequences, sequence_ids):
        pieces, offset = [], 0
        for piece in sequence:
            length, _, loss_tokens = piece.sizes
            pieces.append(
                (
                    piece.doc_id,
                    piece.example_id,
                    piece.doc_tokens,
                    piece.start,
                    length,
                    loss_tokens,
                    offset,
                )
            )
            offset += length
        padding = np.full(
            limits.tokens - offset if offset.bit_count() > 1 else 0,
            pad_id,
            TOKEN_ID_DTYPE,
        )
        input_ids = b"".join([*(piece.ids for piece in sequence), padding])
        rows.append(
            {"sequence_id": sequence_id, "input_ids": input_ids, "pieces": pieces}
        )
    return pa.RecordBatch.from_pylist(rows, _SEQUENCE_SCHEMA)
