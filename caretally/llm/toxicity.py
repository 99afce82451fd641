"""Score toxicity with a weighted lexicon.

Texts are normalized so that homoglyphs and leetspeak match the plain word. A single Aho-Corasick pass finds all terms
and exception phrases, and matches inside an exception are ignored. The score is a logistic function of the weighted
hits per hundred words. A lexicon can be written by hand or learned from labelled texts.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count_if,
    explode,
    lit,
    log,
    octet_length,
    size,
    substring,
    when,
    zeroifnull,
)

from caretally.llm.text import (
    MAX_WORD_BYTES,
    document_id,
    iter_text_blocks,
    text_or_empty,
)
from caretally.workspace import materialize, scratch_scope

# Harmless phrases containing a word that is an insult in other contexts.
EXCEPTIONS = (
    "circus clown",
    "class clown",
    "clown fish",
    "dumb waiter",
    "fool proof",
    "garbage collect*",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pathetic fallacy",
    "soap scum",
    "trash bag*",
    "trash bin*",
    "trash can",
    "trash cans",
)
# Maps Cyrillic and Greek letters to their Latin look-alikes.
HOMOGLYPHS = dict(
    zip(
        "авекмнорстухіјѕԁԛԝ" "ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ" "αβεηικνορτυχω",
        "abekmhopctyxijsdqw" "abezhikmnoptyx" "abenikvoptuxw",
        strict=True,
    )
)
# Maps leetspeak digits and symbols to letters. Since 1 can mean i or l, normalization merges those two letters.
SUBSTITUTIONS = str.maketrans("01345789@$!", "oieastbgasi")

PRIOR_WORDS = 50
"""Smoothing term added to the word count, so that one hit in a very short text is strong but bounded evidence."""

_STEM_LENGTHS = (4, 5, 6, 7, 8)
_SYMBOL_OR_DIGIT = re.compile(r"[0-9@$!]")
_PUNCTUATION = re.compile(r"[@$!]{3,}|!+(?!\w)|(?<!\w)[!@]+")
_NUMBER = re.compile(r"(?<!\S)[0-9$]+(?!\S)")


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms and exceptions, each a word or phrase. An entry ending in `*` is a stem and matches any suffix."""

    weights: Mapping[str, float]
    exceptions: Sequence[str] = EXCEPTIONS
    bias: float = -4.0


class TextNormalizer(dict):
    """Normalizes text to plain lowercase words separated by single spaces, caching each character's translation."""

    def __missing__(self, code_point: int) -> str:
        normalized = ""
        for char in unicodedata.normalize("NFKD", chr(code_point)):
            if char.isalnum() or char in "@$!":
                normalized += (
                    HOMOGLYPHS.get(char)
                    or HOMOGLYPHS.get(char.lower())
                    or char.casefold()
                )
            elif unicodedata.category(char) not in ("Mn", "Mc", "Me", "Cf"):
                normalized += " "
        self[code_point] = normalized.replace("l", "i")
        return self[code_point]

    def fold(self, text: str) -> str:
        normalized = text.translate(self)
        if _SYMBOL_OR_DIGIT.search(normalized):
            normalized = _NUMBER.sub("#", _PUNCTUATION.sub(" ", normalized)).translate(
                SUBSTITUTIONS
            )
        return " ".join(normalized.split())


class _LexiconMatcher:
    def __init__(self, terms: Sequence[str], exceptions: Sequence[str]):
        self._folder = TextNormalizer()
        self._automaton = ahocorasick.Automaton()
        for term_id, entry in [
            *enumerate(terms),
            *((None, phrase) for phrase in exceptions),
        ]:
            if normalized := self._folder.fold(entry):
                pattern = f" {normalized}" if entry.endswith("*") else f" {normalized} "
                self._automaton.add_word(
                    pattern, (term_id, len(pattern), len(normalized))
                )
        self._automaton.make_automaton()

    def hits(self, text: str) -> tuple[Counter[int], float]:
        """Return the hit count per term, excluding exceptions, and the rate per hundred words that one hit adds."""
        normalized = self._folder.fold(text)
        matches = (
            self._automaton.iter(f" {normalized} ") if len(self._automaton) else ()
        )
        spans = [
            (last - width, last - width + length, term_id)
            for last, (term_id, width, length) in matches
        ]
        exception_spans = sorted(
            (start, end) for start, end, term_id in spans if term_id is None
        )
        starts = [start for start, _ in exception_spans]
        max_ends = list(
            accumulate((end for _, end in exception_spans), max, initial=-1)
        )
        hit_counts = Counter(
            term_id
            for start, end, term_id in spans
            if end > max_ends[bisect_right(starts, start)]
        )
        return hit_counts, 100 / (normalized.count(" ") + 1 + PRIOR_WORDS)


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return `doc_id`, a `score` between 0 and 1, and `n_hits` for each input row, without a shuffle.

    A text with no hits, including a null or empty one, is scored on the bias alone. Texts are never truncated, and
    overlapping terms all count. If entries normalize to the same pattern, the last one is used and exceptions take
    precedence over terms. Null and duplicate ids pass through, and an empty input gives an empty result.
    """
    terms = list(lexicon.weights)
    weights = list(lexicon.weights.values())
    exceptions = list(lexicon.exceptions)
    bias = lexicon.bias

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = _LexiconMatcher(terms, exceptions)
        for block in iter_text_blocks(batches):
            matches = [matcher.hits(text) for text in block["text"].to_pylist()]
            weighted_rates = [
                per_hit * sum(weights[i] * count for i, count in hits.items())
                for hits, per_hit in matches
            ]
            scores = _sigmoid(bias + np.array(weighted_rates))
            counts = [hits.total() for hits, _ in matches]
            yield pa.record_batch(
                {"doc_id": block["doc_id"], "score": scores, "n_hits": counts}
            )

    return docs.select(document_id(), text_or_empty()).mapInArrow(
        score_batches, "doc_id bigint, score double, n_hits bigint"
    )


@scratch_scope()
def learn_lexicon(
    examples: DataFrame,
    exceptions: Sequence[str] = EXCEPTIONS,
    max_terms: int = 2_000,
    ridge: float = 0.05,
) -> Lexicon:
    """Learn terms and weights from a bounded sample of `text` with `label` 1 for toxic; see `sample_labelled_texts`.

    Spark counts all words and stems and selects up to `max_terms` candidates most overrepresented in toxic texts. A
    logistic regression on their rates, constrained to non-negative weights, then drops candidates that only co-occur
    with toxic terms. Unlabelled rows are ignored. The lexicon is empty unless both classes are present.
    """
    labelled = examples.filter(col("label").isNotNull()).select(
        text_or_empty(), (col("label") == 1).alias("toxic")
    )
    terms = _select_candidate_terms(labelled, max_terms)
    if not terms:
        return Lexicon({}, exceptions)

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = _LexiconMatcher(terms, exceptions)
        for block in iter_text_blocks(batches):
            matches = [matcher.hits(text) for text in block["text"].to_pylist()]
            hit_terms = pa.array(
                [list(hits) for hits, _ in matches], pa.list_(pa.int32())
            )
            rates = [
                [per_hit * count for count in hits.values()]
                for hits, per_hit in matches
            ]
            hit_rates = pa.array(rates, pa.list_(pa.float32()))
            yield pa.record_batch(
                {"toxic": block["toxic"], "terms": hit_terms, "rates": hit_rates}
            )

    features = labelled.mapInArrow(
        extract_features, "toxic boolean, terms array<int>, rates array<float>"
    )
    weights = _fit_weights(
        features.filter(size("terms") > 0).toArrow(), len(terms), ridge
    ).round(3)
    return Lexicon(
        {term: float(weight) for term, weight in zip(terms, weights) if weight > 0},
        exceptions,
    )


def _select_candidate_terms(
    labelled: DataFrame, max_terms: int, min_ratio: float = 5.0, min_llr: float = 6.0
) -> list[str]:
    """Select terms at least `min_ratio` times as frequent in toxic texts, with binomial log-likelihood ratio >= `min_llr`."""

    def extract_distinct_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        normalizer = TextNormalizer()
        for block in iter_text_blocks(batches):
            distinct_words = [
                list(set(normalizer.fold(text).split()))
                for text in block["text"].to_pylist()
            ]
            yield pa.record_batch(
                {
                    "toxic": block["toxic"],
                    "words": pa.array(distinct_words, pa.list_(pa.string())),
                }
            )

    doc_words = labelled.mapInArrow(
        extract_distinct_words, "toxic boolean, words array<string>"
    )
    by_word = doc_words.select("toxic", explode("words").alias("word")).groupBy("word")
    counts = by_word.agg(
        count_if("toxic").alias("bad"), count_if(~col("toxic")).alias("good")
    )
    counts = materialize(counts, "word-counts")
    total_toxic, total_benign = counts.agg(F.sum("bad"), F.sum("good")).first()
    if not total_toxic or not total_benign:
        return []
    stems = [
        when(F.length("word") >= n, concat(substring("word", 1, n), lit("*")))
        for n in _STEM_LENGTHS
    ]
    full_word = when(octet_length("word") <= MAX_WORD_BYTES, col("word"))
    by_term = (
        counts.withColumn("term", explode(array(full_word, *stems)))
        .dropna()
        .groupBy("term")
    )
    toxic = col("bad")
    benign = col("good")
    prior = total_toxic / (total_toxic + total_benign)
    llr = sum(
        zeroifnull(n * log(n / (toxic + benign) / p))
        for n, p in ((toxic, prior), (benign, 1 - prior))
    )
    candidates = (
        by_term.agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
        .filter(
            (toxic / total_toxic >= min_ratio * benign / total_benign)
            & (llr >= min_llr)
        )
        .orderBy(llr.desc(), "term")
    )
    return [row.term for row in candidates.limit(max_terms).collect()]


def _fit_weights(
    features: pa.Table, num_terms: int, ridge: float, steps: int = 400
) -> np.ndarray:
    """Fit weights on the sparse example-term matrix by projected gradient descent with per-term step sizes."""
    hits = features["terms"].combine_chunks()
    example_ids = hits.value_parent_indices().to_numpy()
    term_ids = hits.flatten().to_numpy()
    rates = features["rates"].combine_chunks().flatten().to_numpy()
    labels = features["toxic"].to_numpy()
    weights = np.zeros(num_terms)
    squared_gradients = np.ones(num_terms)
    for _ in range(steps):
        error = (
            _sigmoid(
                Lexicon.bias
                + np.bincount(example_ids, weights[term_ids] * rates, len(labels))
            )
            - labels
        )
        gradient = (
            np.bincount(term_ids, error[example_ids] * rates, num_terms)
            + ridge * weights
        )
        squared_gradients = 0.9 * squared_gradients + gradient**2
        weights = np.maximum(
            weights - 0.5 * gradient / np.sqrt(squared_gradients + 1e-2), 0
        )
    return weights


def _sigmoid(logit: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logit / 2)
