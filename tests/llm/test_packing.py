from __future__ import annotations

import zlib
from collections import defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from caretally.llm import queries, tokens
from caretally.llm.packing import (
    SequenceLimits,
    Piece,
    pack_sequences,
    bin_pack_examples,
)
from caretally.llm.recipes import read_table
from caretally.llm.tokens import TokenEncoder
from tests.llm.support import (
    create_documents_df,
    physical_plan,
    generate_text,
    get_tokenizer_path,
)
from tests.support import rows_of, get_sample_folder


def encode_text(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def lengths(examples: list[tuple[int, int]], limits: SequenceLimits) -> list[list[int]]:
    pieces = [
        Piece(i, i, length, prompt_length, 0, np.zeros(length))
        for i, (length, prompt_length) in enumerate(examples)
    ]
    return [
        [len(piece.ids) for piece in sequence]
        for sequence in bin_pack_examples(pieces, limits)
    ]


def test_word_level_encoding_matches_tokenizer_ids(monkeypatch):
    monkeypatch.setattr(tokens, "MAX_REMEMBERED_PARTS", 50)
    random = Random(15)
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    fragments = [
        *"aeÉΣİß1漢.,)' \t\n\x0b\x1c\x85\xa0\N{COMBINING ACUTE ACCENT}",
        "'s",
        "Word",
    ]
    encoder = TokenEncoder(tokenizer.to_str(), by_word=True)
    for special_tokens in (
        [],
        ["<|startoftext|>", "<|endoftext|>", "<|ENDOFTEXT|>"],
        [],
    ):
        texts = [
            "".join(random.choices(fragments + special_tokens, k=random.randrange(30)))
            for _ in range(300)
        ]
        assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == [
            encode_text(tokenizer, text) for text in texts
        ]


def test_packing_prefers_piece_best_aligned_with_remaining_capacity():
    # After the first example, most of the remaining capacity is for loss tokens, so the shorter example with more
    # loss tokens is chosen over the longer one.
    limits = SequenceLimits(tokens=100, segments=2, loss_tokens=50, max_gap=100)
    assert lengths([(70, 55), (30, 29), (20, 0)], limits) == [[70, 20], [30]]


def test_packing_splits_examples_only_when_gap_exceeds_max_gap():
    assert lengths([(6, 0)] * 3, SequenceLimits(tokens=10, max_gap=4)) == [
        [6],
        [6],
        [6],
    ]
    assert lengths([(6, 0)] * 3, SequenceLimits(tokens=10, max_gap=3)) == [
        [6, 4],
        [6, 2],
    ]


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_packing_round_trips_examples_and_respects_all_limits(spark, name, by_word):
    random = Random(16)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    # Synthetic instruction data; the third column holds the prompt.
    rows = [
        (
            i,
            generate_text(random, random.randrange(30)),
            generate_text(random, random.randrange(50)),
        )
        for i in range(150)
    ]
    rows += [
        (None, None, None),
        *[(200, "", "")] * 12,
        (201, generate_text(random, 20_000), generate_text(random, 300)),
    ]
    limits = SequenceLimits(tokens=128, segments=4, loss_tokens=64)
    packed_df = pack_sequences(
        create_documents_df(spark, rows),
        get_tokenizer_path(name),
        1,
        limits,
        "lang",
        pad_id=7,
        by_word=by_word,
    )

    pieces_by_example = defaultdict(list)
    sequences = packed_df.collect()
    for sequence in sequences:
        ids, used_tokens = np.frombuffer(sequence.input_ids, "<u4").tolist(), 0
        for piece in sequence.pieces:
            assert piece.offset == used_tokens
            used_tokens += piece.length
            pieces_by_example[piece.example_id, piece.doc_id].append(
                (piece.start, ids[piece.offset : used_tokens], piece.loss_tokens)
            )
        assert (
            len(sequence.pieces) <= 4
            and sum(piece.loss_tokens for piece in sequence.pieces) <= 64
        )
        assert used_tokens <= 128 and ids[used_tokens:] == [7] * (
            0 if used_tokens in (1, 2, 4, 8, 16, 32, 64) else 128 - used_tokens
        )
    reconstructed = [
        (
            doc_id,
            [token for _, ids, _ in sorted(pieces) for token in ids],
            sum(loss_tokens for _, _, loss_tokens in pieces),
        )
        for (_, doc_id), pieces in pieces_by_example.items()
    ]
    expected = [
        (
            doc_id,
            [*encode_text(tokenizer, prompt), *encode_text(tokenizer, text), 1],
            len(encode_text(tokenizer, text)) + 1,
        )
        for doc_id, text, prompt in rows
    ]
    assert sorted(reconstructed, key=repr) == sorted(expected, key=repr)
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    assert "Exchange" not in physical_plan(packed_df)


def test_packing_query_includes_each_token_once_with_minimal_padding(spark):
    folder = get_sample_folder("sf0.01")
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    documents = rows_of(read_table(spark, folder, "documents"), "doc_id", "text")
    ids_by_doc = {
        doc_id: np.array([*encode_text(tokenizer, text), 1], "<u4")
        for doc_id, text in documents
    }
    doc_offsets = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for doc_id, start, length, checksum, doc_tokens, sequence_id, *_ in rows_of(
        queries.packed_pieces(spark, folder)
    ):
        assert (start, doc_tokens) == (doc_offsets[doc_id], len(ids_by_doc[doc_id]))
        assert checksum == zlib.crc32(ids_by_doc[doc_id][start : start + length])
        doc_offsets[doc_id] += length
        sequence_lengths[sequence_id] += length
    assert doc_offsets == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
    assert max(sequence_lengths.values()) == 2048 and sum(
        sequence_lengths.values()
    ) > 0.995 * 2048 * len(sequence_lengths)
