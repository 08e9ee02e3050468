"""Grade texts by ordinal regression with a cumulative logit link.

A single weight vector over hashed text features scores each text. Increasing thresholds convert
the score to grade probabilities: P(grade >= k) = sigmoid(score - threshold k). Sharing the weights
keeps grades consistently ordered and lets rare grades benefit from all the training data.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portledger.llm.corpus import select_id_and_text
from portledger.llm.training import (
    MAX_TRAINING_BYTES,
    MAX_TRAINING_ROWS,
    TrainingSample,
    draw_balanced_sample,
    minimise,
    sigmoid,
)
from portledger.llm.words import (
    hash_strings,
    hash_tuples,
    run_starts,
    mix_hashes,
    split_segments,
    text_slices,
)

_FEATURE_BITS = 17
_N_FEATURES = 1 << _FEATURE_BITS
_SHAPE_TESTS = (pc.utf8_is_alpha, pc.utf8_is_digit, pc.utf8_is_lower, pc.utf8_is_upper)


@dataclass(frozen=True)
class QualityModel:
    """Ordinal model: sorted training `grades`, a threshold for each but the first, and weights."""

    grades: tuple[float, ...]
    thresholds: tuple[float, ...]
    weights: np.ndarray

    def score(self, text: Column) -> Column:
        """Compute the latent score of each full text, on the same scale as the thresholds."""

        @F.arrow_udf("double")
        def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                for rows in text_slices(texts):
                    yield pa.array(_extract_features(texts[rows]).times(self.weights))

        return score_batches(text)

    def at_least(self, score: Column, grade: float) -> Column:
        """Return the probability of `grade` or higher."""
        if not self.grades or grade <= self.grades[0]:
            return F.lit(1.0)
        cutoffs = [
            cut
            for level, cut in zip(self.grades[1:], self.thresholds)
            if level >= grade
        ]
        return 1 / (1 + F.exp(cutoffs[0] - score)) if cutoffs else F.lit(0.0)

    def expected_grade(self, score: Column) -> Column:
        """Return the probability-weighted mean grade."""
        expected = F.lit(self.grades[0] if self.grades else None).cast("double")
        for prev_grade, grade in zip(self.grades, self.grades[1:]):
            expected += (grade - prev_grade) * self.at_least(score, grade)
        return expected


def train_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    l2_penalty: float = 1e-5,
    max_rows: int = MAX_TRAINING_ROWS,
    max_bytes: int = MAX_TRAINING_BYTES,
) -> QualityModel:
    """Train on `ratings` (`doc_id`, `grade`), capping the sample at `max_rows` and `max_bytes`.

    Null ratings are ignored. If a document has multiple ratings, the highest is used.
    """
    labels = ratings.select("doc_id", F.col("grade").cast("double").alias("label"))
    return fit_ordinal_regression(
        draw_balanced_sample(docs, labels, max_rows, max_bytes), l2_penalty
    )


def grade_documents(
    docs: DataFrame, model: QualityModel, min_grade: float, min_probability: float = 0.5
) -> DataFrame:
    """Return `doc_id`, `expected_grade`, `tail_probability` and `kept` for each row.

    `tail_probability` is P(grade >= `min_grade`); a row is kept if it is at least
    `min_probability`. Full texts are scored without a shuffle, treating null as empty. Each input
    row yields one output row, including duplicates and null ids. A model trained on a single grade
    always predicts it; one trained on no data predicts null and keeps every row.
    """
    score = F.col("score")
    tail_probability = model.at_least(score, min_grade)
    return (
        select_id_and_text(docs)
        .select("doc_id", model.score(F.col("text")).alias("score"))
        .select(
            "doc_id",
            model.expected_grade(score).alias("expected_grade"),
            tail_probability.alias("tail_probability"),
            (tail_probability >= min_probability).alias("kept"),
        )
    )


def fit_ordinal_regression(sample: TrainingSample, l2_penalty: float) -> QualityModel:
    """Minimise the weighted negative log-likelihood plus `l2_penalty` / 2 * ||weights||^2."""
    grades, ranks = np.unique(sample.labels, return_inverse=True)
    if len(grades) < 2:
        return QualityModel(tuple(grades.tolist()), (), np.zeros(_N_FEATURES))
    batches = [
        (rows, _extract_features(sample.texts[rows]))
        for rows in text_slices(sample.texts)
    ]
    sample_weights = sample.weights / len(ranks)

    def unpack_params(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # Parameterise the gaps in log space to keep the thresholds increasing.
        first_threshold = params[_N_FEATURES]
        gaps = np.exp(params[_N_FEATURES + 1 :])
        return params[:_N_FEATURES], np.cumsum([first_threshold, *gaps])

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, thresholds = unpack_params(params)
        scores = np.concatenate([features.times(weights) for _, features in batches])
        edges = np.array([-np.inf, *thresholds, np.inf])
        lower_margin = scores - edges[ranks]
        upper_margin = edges[ranks + 1] - scores
        gap_term = -np.expm1(-np.diff(edges))[ranks]
        losses = (
            np.logaddexp(0, -lower_margin)
            + np.logaddexp(0, -upper_margin)
            - np.log(gap_term)
        )
        grad_lower = sample_weights * (sigmoid(-lower_margin) + 1 / gap_term - 1)
        grad_upper = -sample_weights * (sigmoid(-upper_margin) + 1 / gap_term - 1)
        grad_score = -(grad_lower + grad_upper)
        grad_weight = sum(
            features.transposed_times(grad_score[rows]) for rows, features in batches
        )
        grad_threshold = (
            np.bincount(ranks, grad_lower)[1:] + np.bincount(ranks, grad_upper)[:-1]
        )
        grad_gap = np.cumsum(grad_threshold[::-1])[::-1] * [1, *np.diff(thresholds)]
        loss = sample_weights @ losses + l2_penalty / 2 * (weights @ weights)
        return loss, np.concatenate([grad_weight + l2_penalty * weights, grad_gap])

    weights, thresholds = unpack_params(
        minimise(objective, np.zeros(_N_FEATURES + len(grades) - 1))
    )
    return QualityModel(tuple(grades.tolist()), tuple(thresholds.tolist()), weights)


class _FeatureMatrix(NamedTuple):
    """Sparse COO matrix with one row per text and at least one entry per row."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns])

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * vector[self.rows], _N_FEATURES)


def _extract_features(texts: pa.Array) -> _FeatureMatrix:
    """Extract hashed word and word-style features, plus a text length bucket indicator.

    Hashed features hold the square root of the relative frequency. A style encodes a word's case
    and length, and whether it repeats the previous word or ends a trigram seen earlier in the text.
    """
    segments = split_segments(texts)
    vocab = pc.ascii_trim_whitespace(segments.distinct)
    shapes = np.minimum(pc.utf8_length(vocab).to_numpy() // 3, 5)
    for predicate in _SHAPE_TESTS:
        shapes = 2 * shapes + predicate(vocab).to_numpy(zero_copy_only=False)
    text_ids = segments.owners()
    text_lengths = np.diff(segments.bounds)
    word_hashes = hash_strings(pc.utf8_lower(vocab))[segments.codes]
    salted_hashes = word_hashes + text_ids.astype(np.uint64)
    trigrams = hash_tuples(
        [salted_hashes, np.roll(salted_hashes, 1), np.roll(salted_hashes, 2)]
    )
    trigram_ids = pa.array(trigrams).dictionary_encode().indices.to_numpy()
    position = np.arange(len(word_hashes)) - segments.bounds[text_ids]
    is_dup_trigram = (np.diff(np.maximum.accumulate(trigram_ids), prepend=-1) == 0) & (
        position > 2
    )
    repeats_previous = (salted_hashes == np.roll(salted_hashes, 1)) & (position > 0)
    style_hashes = mix_hashes(
        4 * shapes[segments.codes] + 2 * is_dup_trigram + repeats_previous
    )

    feature_ids = (np.concatenate([word_hashes, style_hashes]) % _N_FEATURES).astype(
        np.int64
    )
    flat_indices = np.sort(np.tile(text_ids, 2) << _FEATURE_BITS | feature_ids)
    starts = run_starts(flat_indices)
    rows = flat_indices[starts] >> _FEATURE_BITS
    columns = flat_indices[starts] % _N_FEATURES
    values = np.sqrt(np.diff(starts, append=len(flat_indices)) / text_lengths[rows])
    return _FeatureMatrix(
        np.concatenate([rows, np.arange(len(texts))]),
        np.concatenate([columns, np.log2(text_lengths + 1).astype(np.int64)]),
        np.concatenate([values, np.ones(len(texts))]),
    )
