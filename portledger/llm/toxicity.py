"""Score texts for toxicity with a string-kernel SVM that is robust to obfuscated insults.

The SVM scores individual sentences. A logistic calibration model then maps the count and density
of toxic sentences and words in each text to a probability.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portledger.llm.corpus import select_id_and_text, text_column
from portledger.llm.sentence_svm import (
    BIAS,
    SentenceSvm,
    Sentences,
    fit_sentence_svm,
    split_sentences,
)
from portledger.llm.training import (
    MAX_TRAINING_BYTES,
    MAX_TRAINING_ROWS,
    TrainingSample,
    draw_balanced_sample,
    minimise,
    sigmoid,
)
from portledger.llm.words import WordCache, hash_windows, split_segments, text_slices

THRESHOLD = 0.5
# Matches the space between two single letters, as in "i d i o t".
_LETTER_SPACING_PATTERN = r" (?=\p{L}(?![\p{L}\p{N}]))(?<=(?<![\p{L}\p{N}'])\p{L} )"
_CALIBRATION_PENALTY = 0.03
_DEDUP_WINDOW_WORDS = 4


@dataclass(frozen=True)
class ToxicityModel:
    """A sentence SVM and its calibration coefficients. Without an SVM, every score is 0."""

    machine: SentenceSvm | None = None
    curve: np.ndarray | None = None

    def score(self, text: Column) -> Column:
        """Return the probability that the full text is toxic."""
        if self.machine is None:
            return F.lit(0.0)

        @F.arrow_udf("double")
        def score_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return self.score_batches(batches)

        return score_udf(_collapse_spaced_letters(text))

    def score_batches(self, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        """Score a task's text batches, evaluating the kernel once per distinct word."""
        score_cache = WordCache(self.machine.word_scores)
        for texts in batches:
            for row_slice in text_slices(texts):
                sentences = split_sentences(texts[row_slice])
                word_scores = score_cache(sentences.words.distinct).to_numpy()
                features = _calibration_features(
                    sentences, word_scores, len(texts[row_slice])
                )
                yield pa.array(sigmoid(features @ self.curve))


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    max_bytes: int = MAX_TRAINING_BYTES,
) -> ToxicityModel:
    """Train on `labels` (`doc_id`, `toxic`) using at most `max_rows` texts and `max_bytes` in total.

    Texts may be sentences or full documents. Null labels are ignored, and a document is toxic if
    any of its labels is. Returns an empty model unless both classes contain words.
    """
    labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") > 0).cast("int").alias("label")
    )
    return fit_toxicity(
        draw_balanced_sample(
            docs, labels, max_rows, max_bytes, _collapse_spaced_letters
        )
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id`, `score` (0 to 1) and `predicted` (1 if the score is at least 0.5) per row.

    Scoring uses only the full text and needs no shuffle. Null or empty text scores the same as any
    text with no toxic content. Rows with duplicate or null ids are preserved.
    """
    scored = select_id_and_text(docs).select(
        "doc_id", model.score(F.col("text")).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Drop rows that `score_toxicity` predicts to be toxic, keeping all columns."""
    return docs.filter(model.score(text_column()) < THRESHOLD)


def fit_toxicity(sample: TrainingSample) -> ToxicityModel:
    """Fit the SVM and its logistic calibration on a training sample."""
    is_unique = _non_duplicate_mask(sample.texts)
    texts = sample.texts.filter(is_unique)
    is_toxic = sample.labels[is_unique] > 0
    sentences = split_sentences(texts)
    if (
        len(np.unique(is_toxic[sentences.owners[np.diff(sentences.words.bounds) > 0]]))
        < 2
    ):
        return ToxicityModel()
    svm, word_scores = fit_sentence_svm(sentences, is_toxic)
    features = _calibration_features(sentences, word_scores, len(texts))
    weights = sample.weights[is_unique]

    def to_coefficients(params: np.ndarray) -> np.ndarray:
        # Square the slopes to keep them non-negative, so more toxic content never lowers a score.
        return np.append(params[0], params[1:] ** 2)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        coef = to_coefficients(params)
        logits = features @ coef
        loss = (
            weights @ (np.logaddexp(0, logits) - is_toxic * logits)
            + _CALIBRATION_PENALTY * coef @ coef
        )
        gradient = (
            weights * (sigmoid(logits) - is_toxic)
        ) @ features + 2 * _CALIBRATION_PENALTY * coef
        return loss, gradient * np.append(1, 2 * params[1:])

    return ToxicityModel(
        svm, to_coefficients(minimise(objective, np.ones(features.shape[1])))
    )


def _collapse_spaced_letters(text: Column) -> Column:
    """Remove the spaces from words that are spelled out letter by letter."""
    return F.regexp_replace(text, _LETTER_SPACING_PATTERN, "")


def _calibration_features(
    sentences: Sentences, word_scores: np.ndarray, n_texts: int
) -> np.ndarray:
    """Build per-text features: an intercept, and counts and densities of toxic sentences and words."""

    def soft_indicator(margins: np.ndarray) -> np.ndarray:
        return np.clip(margins + 0.25, 0, 1)

    def sum_by_text(sentence_values: np.ndarray) -> np.ndarray:
        return np.bincount(sentences.owners, sentence_values, n_texts)

    toxic_sentences = sum_by_text(soft_indicator(sentences.sums(word_scores) + BIAS))
    toxic_words = sum_by_text(sentences.sums(soft_indicator(word_scores + BIAS)))
    length_norm = 1 + sum_by_text(np.diff(sentences.words.bounds)) / 100
    features = [
        toxic_sentences,
        toxic_words,
        toxic_sentences / length_norm,
        toxic_words / length_norm,
    ]
    return np.column_stack([np.ones(n_texts), *np.log1p(features)])


def _non_duplicate_mask(texts: pa.Array) -> np.ndarray:
    """Return a mask that is False for near-duplicates of earlier texts. Without deduplication,
    every word in a frequently duplicated toxic text would be learned as toxic."""
    segments = split_segments(texts)
    shingles = hash_windows(segments.hashes(), _DEDUP_WINDOW_WORDS)
    text_ids = segments.owners()
    valid_idx = np.flatnonzero(
        text_ids[: len(shingles)] == text_ids[_DEDUP_WINDOW_WORDS - 1 :]
    )
    # Sampling one in eight shingles by hash is enough to detect a duplicate.
    valid_idx = valid_idx[shingles[valid_idx] % 8 == 0]
    _, first_idx, inverse = np.unique(
        shingles[valid_idx], return_index=True, return_inverse=True
    )
    text_ids = text_ids[valid_idx]
    duplicate_counts = np.bincount(
        text_ids, text_ids[first_idx][inverse] != text_ids, len(texts)
    )
    return duplicate_counts <= np.maximum(
        np.bincount(text_ids, minlength=len(texts)) / 2, 1
    )
