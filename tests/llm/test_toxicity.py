"""Tests for toxicity scoring. The insults and their obfuscated spellings are synthetic test data."""

from __future__ import annotations

import math
import re
from random import Random

import pytest

from caretally.llm import queries
from caretally.llm.recipes import read_table
from caretally.llm.toxicity import (
    TextNormalizer,
    Lexicon,
    learn_lexicon,
    score_toxicity,
)
from caretally.operators.rows import create_small_df
from tests.llm.support import create_documents_df, physical_plan, generate_text
from tests.support import rows_of, get_sample_folder

LEXICON = Lexicon(
    {"idiot": 4.0, "trash": 2.0, "stupid*": 3.0, "shut up": 1.0},
    ["trash can", "idiot proof"],
)


@pytest.mark.parametrize(
    ("written", "plain"),
    [
        ("1D10T!!", "idiot"),
        ("id!ot$$$", "idiot"),
        ("@idiot", "idiot"),
        ("1o$3r", "loser"),
        (
            "\N{CYRILLIC SMALL LETTER BYELORUSSIAN-UKRAINIAN I}di\N{GREEK SMALL LETTER OMICRON}t",
            "idiot",
        ),
        ("\N{FULLWIDTH LATIN SMALL LETTER I}dï\N{ZERO WIDTH SPACE}ot", "idiot"),
        ("shut,\n up", "shut up"),
    ],
)
def test_obfuscated_words_normalize_to_plain_form(written, plain):
    assert TextNormalizer().fold(written) == TextNormalizer().fold(plain)


def test_numbers_are_not_normalized_to_words():
    assert TextNormalizer().fold("room 455") != TextNormalizer().fold("room ass")


def test_scores_match_regex_reference_excluding_allowlisted_phrases(spark):
    random = Random(4)
    vocabulary = [
        "idiot",
        "idiots",
        "proof",
        "trash",
        "can",
        "cannot",
        "stupidly",
        "unstupid",
        "shut",
        "up",
        "fine",
    ]
    texts = [
        " ".join(random.choices(vocabulary, k=random.randint(1, 30)))
        for _ in range(200)
    ]
    texts += ["fine " * 300_000 + "idiot", "trash can trash " * 50_000]
    scored_df = score_toxicity(create_documents_df(spark, enumerate(texts)), LEXICON)
    patterns = {
        r"\bidiot\b(?! proof\b)": 4.0,
        r"\btrash\b(?! can\b)": 2.0,
        r"\bstupid": 3.0,
        r"\bshut up\b": 1.0,
    }
    for (_, score, hits), text in zip(rows_of(scored_df), texts, strict=True):
        weights = [
            weight
            for pattern, weight in patterns.items()
            for _ in re.findall(pattern, text)
        ]
        assert hits == len(weights)
        assert score == pytest.approx(
            1 / (1 + math.exp(4 - 100 * sum(weights) / (len(text.split()) + 50)))
        )
    assert "Exchange" not in physical_plan(scored_df)


def test_edge_case_rows_get_bias_only_score(spark):
    rows = [(None, None), (1, ""), (1, ""), (2, "!!! 123")]
    for lexicon in (LEXICON, Lexicon({}, [])):
        expected = [
            (doc_id, pytest.approx(1 / (1 + math.exp(4))), 0) for doc_id, _ in rows
        ]
        assert (
            rows_of(score_toxicity(create_documents_df(spark, rows), lexicon))
            == expected
        )


def test_learned_lexicon_detects_unseen_and_obfuscated_terms(spark):
    random = Random(5)

    def make_text(insults: list[str]) -> str:
        return " ".join(
            f"{generate_text(random, 40)} {random.choice(insults)}"
            for _ in range(random.randint(2, 6))
        )

    examples = [(make_text(["gromp", "vilxa", "vilxo", "vilxu"]), 1) for _ in range(40)]
    examples += [(make_text([""]), 0) for _ in range(150)]
    labelled_df = create_small_df(
        spark, [*examples, (None, 1), ("gromp", None)], "text string, label int"
    )
    lexicon = learn_lexicon(labelled_df)
    unseen_texts = [make_text(["GR0MP", "v1lxes"]) for _ in range(20)] + [
        make_text([""]) for _ in range(80)
    ]
    scores = rows_of(
        score_toxicity(create_documents_df(spark, enumerate(unseen_texts)), lexicon),
        "doc_id",
        "score",
    )
    assert [doc_id for doc_id, score in scores if score >= 0.3] == list(range(20))
    assert learn_lexicon(labelled_df.filter("label = 0")).weights == {}


def test_toxicity_query_is_accurate_on_held_out_documents(spark):
    folder = get_sample_folder("sf0.01")
    scored_df = queries.toxicity_scores(spark, folder).join(
        read_table(spark, folder, "labels"), "doc_id"
    )
    outcomes = rows_of(scored_df.filter("held_out"), "toxic", "predicted")
    assert outcomes.count((1, 1)) >= 10
    assert outcomes.count((0, 1)) + outcomes.count((1, 0)) <= 2
