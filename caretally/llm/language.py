"""Identify languages with a string kernel and kernel ridge regression.

The blended-spectrum presence kernel of two texts is the number of character n-grams, of any length up to `max_order`,
that both contain, with cosine normalisation (Ionescu, Popescu and Cahill, 2016). A few landmark texts define a Nystrom
approximation, in which a one-vs-rest ridge regression is fitted for each language. Each batch of texts is encoded as a
binary matrix of hashed n-grams, so kernels and predictions are matrix products. Prediction requires no shuffle.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from caretally.llm.examples import sample_per_label
from caretally.llm.text import document_id, iter_text_blocks, text_or_empty
from caretally.workspace import materialize, scratch_scope

UNDETERMINED = "und"

_TEXTS_PER_BATCH = 32
_CHARS_PER_SLICE = 1 << 20
_NUM_FIT_TASKS = 8
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class CharNgramHasher:
    """Hashes lowercase character n-grams of length up to `max_order` to `hash_bits` bits. Non-letters become spaces."""

    max_order: int = 4
    hash_bits: int = 17

    def batches(self, texts: Sequence[str]) -> Iterator[np.ndarray]:
        """Yield n-gram presence matrices with one row per text. A text without letters has no n-grams."""
        is_letter = np.char.isalpha(
            np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1")
        )
        for batch_start in range(0, len(texts), _TEXTS_PER_BATCH):
            batch = texts[batch_start : batch_start + _TEXTS_PER_BATCH]
            presence = np.zeros((len(batch), 1 << self.hash_bits), bool)
            for row, text in zip(presence, batch):
                padded = f" {text.lower()} "
                for start in range(0, len(padded), _CHARS_PER_SLICE):
                    chunk = padded[start : start + _CHARS_PER_SLICE + self.max_order]
                    code_points = np.frombuffer(chunk.encode("utf-32-le"), "<u4")
                    if (letter_mask := is_letter.take(code_points)).any():
                        self._mark(row, np.where(letter_mask, code_points, ord(" ")))
            yield presence

    def _mark(self, row: np.ndarray, code_points: np.ndarray) -> None:
        hashes = np.zeros(len(code_points) + 1, np.uint32)
        for offset in range(min(self.max_order, len(code_points))):
            hashes = (hashes[:-1] + code_points[offset:]) * _HASH_MULTIPLIER
            row[(hashes >> (32 - self.hash_bits)).astype(np.intp)] = True


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier.

    `weights` has shape (n-grams, languages) and is the landmarks' presence matrix times their regression coefficients.
    """

    languages: tuple[str, ...]
    spectrum: CharNgramHasher
    weights: np.ndarray


@scratch_scope()
def fit_languages(
    docs: DataFrame,
    per_language: int = 2_000,
    landmarks: int = 256,
    ridge: float = 0.01,
    spectrum: CharNgramHasher = CharNgramHasher(),
) -> LanguageModel:
    """Fit a language classifier on the `text` and `lang` of at most `per_language` documents per language.

    Rows with no language or no letters are ignored, and duplicates count once. Landmarks are split evenly across
    languages, with at least one each. Only the landmarks and a few landmark-by-landmark matrices are collected to the
    driver.
    """
    labelled = docs.select("doc_id", "text", col("lang").alias("label"))
    sample = sample_per_label(labelled, per_language).filter(
        col("text").rlike(r"\p{L}")
    )
    examples = materialize(
        sample.select("text", "label").distinct(), "language-examples"
    )
    row_number = F.row_number().over(
        Window.partitionBy("label").orderBy(xxhash64("text"))
    )
    languages = sorted(
        row.label for row in examples.select("label").distinct().collect()
    )
    if not languages:
        return LanguageModel(
            (), spectrum, np.zeros((1 << spectrum.hash_bits, 0), np.float32)
        )
    landmark_texts = examples.withColumn("place", row_number).filter(
        col("place") <= max(1, landmarks // len(languages))
    )
    landmark_matrix = _collect_presence_matrix(landmark_texts, spectrum)

    landmark_norms = np.sqrt(landmark_matrix.sum(axis=1))
    gram, moments = _build_normal_equations(
        examples, languages, landmark_matrix, spectrum
    )
    # Whitening by the landmark kernel matrix reduces the Nystrom problem to ordinary ridge regression.
    landmark_kernel = np.vstack(
        [
            _cosine_product(rows, landmark_matrix.T)
            for rows in np.array_split(landmark_matrix, -(-len(landmark_matrix) // 8))
        ]
    )
    eigvals, eigvecs = np.linalg.eigh(landmark_kernel / landmark_norms)
    whitening = eigvecs[:, eigvals > 1e-5] / np.sqrt(eigvals[eigvals > 1e-5])
    solution = np.linalg.solve(
        whitening.T @ gram @ whitening + ridge * np.eye(whitening.shape[1]),
        whitening.T @ moments,
    )
    weights = np.zeros((landmark_matrix.shape[1], len(languages)), np.float32)
    for ngram_mask, coefficients in zip(
        landmark_matrix, whitening @ solution / landmark_norms[:, None]
    ):
        weights[ngram_mask] += coefficients
    return LanguageModel(tuple(languages), spectrum, weights)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of each input row, returning `doc_id`, `lang_pred` and `score`.

    `score` is the predicted language's share of the sum of all positive model outputs. A text that is null or has no
    letters gets `und` and score 0, as does every text if the model has no languages. Ties go to the language that sorts
    first. Long texts are processed in slices, without truncation. Null and duplicate ids pass through, and empty input
    gives an empty result.
    """
    hasher = model.spectrum
    labels = pa.array([*model.languages, UNDETERMINED])
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(model.weights)

    def compute_raw_scores(presence: np.ndarray) -> np.ndarray:
        undetermined = np.where(presence.any(axis=1), -np.inf, np.inf)
        return np.column_stack(
            [_cosine_product(presence, broadcast_weights.value), undetermined]
        )

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            raw_scores = np.vstack(
                [
                    compute_raw_scores(presence)
                    for presence in hasher.batches(block["text"].to_pylist())
                ]
            )
            positive_scores = raw_scores[:, :-1].clip(min=0)
            score = positive_scores.max(axis=1, initial=0) / positive_scores.sum(
                axis=1
            ).clip(min=1e-12)
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "lang_pred": labels.take(raw_scores.argmax(1)),
                    "score": score,
                }
            )

    texts = docs.select(document_id(), text_or_empty())
    return texts.mapInArrow(predict, "doc_id bigint, lang_pred string, score double")


def _cosine_product(presence: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Multiply the L2-normalised rows of `presence` by `matrix`, skipping n-grams that are absent from every row."""
    active_ngrams = np.flatnonzero(presence.any(axis=0))
    dense = presence.take(active_ngrams, axis=1).astype(np.float64)
    return (
        dense
        @ matrix[active_ngrams].astype(np.float64)
        / np.sqrt(dense.sum(axis=1, keepdims=True).clip(min=1))
    )


def _collect_presence_matrix(texts: DataFrame, spectrum: CharNgramHasher) -> np.ndarray:
    def pack_presence_bits(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            for presence in spectrum.batches(block["text"].to_pylist()):
                yield pa.record_batch(
                    {"bits": [row.tobytes() for row in np.packbits(presence, axis=1)]}
                )

    packed_rows = sorted(
        row.bits
        for row in texts.select("text")
        .mapInArrow(pack_presence_bits, "bits binary")
        .collect()
    )
    return (
        np.unpackbits(np.frombuffer(b"".join(packed_rows), np.uint8))
        .reshape(len(packed_rows), -1)
        .view(bool)
    )


def _build_normal_equations(
    examples: DataFrame,
    languages: Sequence[str],
    landmark_matrix: np.ndarray,
    spectrum: CharNgramHasher,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute K'K and K'Y, where K is the example-by-landmark kernel matrix and Y holds the one-hot language labels."""
    num_landmarks = len(landmark_matrix)
    packed_landmarks = examples.sparkSession.sparkContext.broadcast(
        np.packbits(landmark_matrix.T, axis=1)
    )

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        landmarks_by_ngram = np.unpackbits(
            packed_landmarks.value, axis=1, count=num_landmarks
        )
        norms = np.sqrt(landmarks_by_ngram.sum(axis=0))
        sums = np.zeros((num_landmarks, num_landmarks + len(languages)))
        for block in iter_text_blocks(batches):
            products = [
                _cosine_product(presence, landmarks_by_ngram)
                for presence in spectrum.batches(block["text"].to_pylist())
            ]
            kernel = np.vstack(products) / norms
            targets = np.eye(len(languages))[
                [languages.index(label) for label in block["label"].to_pylist()]
            ]
            sums += kernel.T @ np.hstack([kernel, targets])
        yield pa.record_batch({"sums": [sums.tobytes()]})

    partial_sums = (
        examples.repartition(_NUM_FIT_TASKS)
        .mapInArrow(compute_partial_sums, "sums binary")
        .collect()
    )
    sums = sum(np.frombuffer(row.sums) for row in partial_sums).reshape(
        num_landmarks, -1
    )
    return sums[:, :num_landmarks], sums[:, num_landmarks:]
