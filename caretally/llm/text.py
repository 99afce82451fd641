"""What a word is, as a column expression and for Arrow batches inside a task."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    regexp_extract_all,
    transform,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

BLOCK_BYTES = 4 << 20
"""How much text a task works on at a time, which bounds its memory."""

MAX_WORD_BYTES = 200
"""No vocabulary or lexicon spells out longer words, so that the number of their entries also bounds their size."""


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def document_id() -> Column:
    return col("doc_id").cast("bigint").alias("doc_id")


def words(text: Column | str) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once. Mentioned directly in an array function's lambda, it is evaluated per element."""
    return transform(array(value), lambda bound: body(bound))[0]


class TokenizedTexts(NamedTuple):
    """The words of several texts: those of text `i` are `distinct[codes[offsets[i]:offsets[i + 1]]]`."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts so that whatever is done per word needs doing only once for each distinct word."""
    pieces = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(pieces.values).to_numpy() > 0
    encoded = pieces.values.filter(is_word).dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        lengths_to_offsets(is_word)[pieces.offsets.to_numpy()],
    )


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of whole rows that hold about `block_bytes` of `text` each."""
    for batch in filter(len, batches):
        starts = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())[:-1]
        cuts = np.flatnonzero(np.diff(starts // block_bytes)) + 1
        for start, stop in pairwise([0, *cuts, len(batch)]):
            yield batch.slice(start, stop - start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where runs of these lengths start when laid end to end, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
