"""Sentence-level SVM with a subsequence kernel and a Nystrom approximation.

The kernel between two sentences is the sum of the squared subsequence kernel over all word pairs.
The Nystrom method projects it onto a few hundred landmark words, so the model can be trained as a
linear SVM and a sentence's margin is a sum of per-word scores.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from portledger.llm.string_kernel import SubsequenceKernel
from portledger.llm.training import minimise
from portledger.llm.words import (
    Words,
    letters_and_digits,
    to_python_strings,
    ranges,
    to_raw_bytes,
    release_memory,
    slice_by_size,
    split_segments,
)

# Fixed intercept: the margin of a sentence with no evidence. A learned one could be positive when
# clean sentences happen to be longer, which would flag text in unseen languages as toxic.
BIAS = -1.3

_SUSPECT_LANDMARKS, _CONTRAST_LANDMARKS = 224, 160
# A word is a cue if it, or its stem, is enriched in positive texts significantly beyond this ratio.
_MIN_CUE_ENRICHMENT = 2.5
_STEM_LENGTHS = range(3, 9)
_N_FIT_ROUNDS = 3
_SENTENCES_PER_CLASS = 6_000
_MISSPELLINGS_PER_CUE = 12
_L2_PENALTY = 0.25
_WORDS_PER_BLOCK = 2_048
_MAX_WORD_LENGTH = 64
# Similarities are quantised to one byte during training; the table maps levels to kernel values.
_QUANTISATION_LEVELS = 255
_KERNEL_BY_LEVEL = (
    np.arange(_QUANTISATION_LEVELS + 1, dtype=np.float32) / _QUANTISATION_LEVELS
) ** 2


class Sentences(NamedTuple):
    """Tokenized sentences, delimited by `words.bounds`; `owners` maps each to its source text."""

    words: Words
    owners: np.ndarray

    def sums(self, word_values: np.ndarray) -> np.ndarray:
        """Sum `word_values`, indexed by distinct word, over the words of each sentence."""
        return np.bincount(
            self.words.owners(), word_values[self.words.codes], len(self.owners)
        )


@dataclass(frozen=True)
class SentenceSvm:
    """Classifier that predicts positive if a sentence's margin (`BIAS` + `word_scores`) is > 0."""

    kernel: SubsequenceKernel
    coefficients: np.ndarray

    def word_scores(self, words: pa.Array) -> pa.Array:
        """Return each word's contribution to the margin."""
        blocks = [
            (rows * rows) @ self.coefficients
            for rows in self.kernel.similarities(words)
        ]
        return pa.array(np.concatenate([np.zeros(0), *blocks]))


def split_sentences(texts: pa.Array) -> Sentences:
    """Split on newlines and `.!?`, normalise case and punctuation, and break up overlong words."""
    segments = split_segments(texts)
    if pc.binary_length(segments.distinct).to_numpy().max(initial=0) > _MAX_WORD_LENGTH:
        wrapped_texts = pc.replace_substring_regex(
            texts, rf"\S{{{_MAX_WORD_LENGTH}}}", r"\0 "
        )
        segments = split_segments(wrapped_texts)
    data, offsets = to_raw_bytes(segments.distinct)
    has_newline = pc.match_substring(segments.distinct, "\n").to_numpy(
        zero_copy_only=False
    )
    is_start = np.append(has_newline[segments.codes], True)
    is_start[1:] |= np.isin(data[offsets[1:] - 1], list(b".!?"))[segments.codes]
    is_start[segments.bounds] = True
    bounds = np.flatnonzero(is_start)
    text_ids = np.searchsorted(segments.bounds, bounds[:-1], side="right") - 1
    return Sentences(
        segments._replace(bounds=bounds).normalised(letters_and_digits), text_ids
    )


def fit_sentence_svm(
    sentences: Sentences, text_labels: np.ndarray
) -> tuple[SentenceSvm, np.ndarray]:
    """Fit a sentence SVM from text-level labels and return it with its word scores.

    Every sentence of a negative text is negative, and the only sentence of a positive text is
    positive. Longer positive texts have no sentence-level labels, so their positives are inferred:
    first from cue words, then from the previous round's predictions.
    """
    words = sentences.words
    rng = np.random.default_rng(0)
    in_positive = text_labels[sentences.owners]
    stats = _compute_word_stats(words, in_positive[words.owners()])
    release_memory()
    landmarks, levels = _choose_landmarks(words.distinct, stats)
    kernel = SubsequenceKernel(landmarks)
    projection = _nystrom_projection(kernel, landmarks)
    is_strong_cue = pc.is_in(
        landmarks, words.distinct.filter(stats.is_cue_without_stem)
    )
    variants = _generate_misspellings(landmarks.filter(is_strong_cue), rng)
    augmented = [
        (rows**2).astype(np.float32) @ projection
        for rows in kernel.similarities(variants)
    ]

    has_words = np.diff(words.bounds) > 0
    is_only_sentence = np.bincount(sentences.owners, has_words)[sentences.owners] == 1
    negatives = np.flatnonzero(~in_positive & has_words)
    margins = sentences.sums(stats.is_cue)
    weights = np.zeros(projection.shape[1])
    hard_negs = np.zeros(0, np.int64)
    for _ in range(_N_FIT_ROUNDS):
        positives = np.flatnonzero(
            in_positive & has_words & (is_only_sentence | (margins > 0))
        )
        top_negs = negatives[
            np.argsort(-margins[negatives])[: _SENTENCES_PER_CLASS // _N_FIT_ROUNDS]
        ]
        hard_negs = np.union1d(hard_negs, top_negs)
        random_negs = rng.permutation(negatives)[:_SENTENCES_PER_CLASS]
        samples = rng.permutation(positives)[:_SENTENCES_PER_CLASS], np.union1d(
            hard_negs, random_negs
        )
        features = [
            _sentence_features(words, sample, levels) @ projection for sample in samples
        ]
        weights = _fit_linear_svm(
            np.vstack([features[0], *augmented]), features[1], weights
        )
        coefficients = projection @ weights.astype(np.float32)
        blocks = np.split(
            levels, range(_WORDS_PER_BLOCK, len(levels), _WORDS_PER_BLOCK)
        )
        scores = np.concatenate(
            [_KERNEL_BY_LEVEL[block] @ coefficients for block in blocks]
        )
        margins = sentences.sums(scores) + BIAS
    return SentenceSvm(kernel, coefficients.astype(np.float64)), scores


class _WordStats(NamedTuple):
    """Positive-class enrichment score, negative-class count and cue flags per distinct word."""

    leaning: np.ndarray
    n_negative: np.ndarray
    is_cue: np.ndarray
    is_cue_without_stem: np.ndarray


def _compute_word_stats(words: Words, in_positive: np.ndarray) -> _WordStats:
    n_words = len(words.distinct)
    # Count each word once per distinct preceding word, so that repetition adds no evidence.
    bigrams = words.codes.astype(np.int64) * n_words + np.roll(words.codes, 1)
    is_run_start = words.codes != np.roll(words.codes, 1)
    n_positive, n_negative = (
        np.bincount(
            pc.unique(bigrams[is_run_start & mask]).to_numpy() // n_words,
            minlength=n_words,
        )
        for mask in (in_positive, ~in_positive)
    )
    odds = (n_positive.sum() + 1) / (n_negative.sum() + 1)

    def score_groups(groups: np.ndarray) -> np.ndarray:
        pos_total, neg_total = (
            np.bincount(groups, counts) for counts in (n_positive, n_negative)
        )
        return (np.sqrt(pos_total) - np.sqrt(_MIN_CUE_ENRICHMENT * odds * neg_total))[
            groups
        ]

    score = max_score = score_groups(np.arange(n_words))
    lengths = pc.utf8_length(words.distinct).to_numpy()
    for length in _STEM_LENGTHS:
        stems = (
            pc.utf8_slice_codeunits(words.distinct, 0, length)
            .dictionary_encode()
            .indices
        )
        max_score = np.maximum(
            max_score, score_groups(2 * stems.to_numpy() + (lengths > length))
        )
    # Based on the largest positive-only count expected by chance in a vocabulary of this size.
    threshold = np.sqrt(np.log(n_words) / np.log1p(1 / odds))
    return _WordStats(
        score, n_negative, (score > 0) & (max_score > threshold), score > threshold
    )


def _choose_landmarks(
    words: pa.Array, stats: _WordStats
) -> tuple[pa.Array, np.ndarray]:
    """Select landmarks and return them with the quantised word-landmark similarity matrix.

    Suspect landmarks are the words most enriched in positive texts. Contrast landmarks are
    frequent words in negative texts that resemble cues, which the model must learn to distinguish.
    """
    suspect_ids = np.lexsort((-stats.leaning, ~stats.is_cue))[:_SUSPECT_LANDMARKS]
    n_contrast = min(_CONTRAST_LANDMARKS, len(words))
    levels = np.empty((len(words), len(suspect_ids) + n_contrast), np.uint8)
    _fill_quantised_similarities(
        levels[:, : len(suspect_ids)], words.take(suspect_ids), words
    )
    similarity = (
        levels[:, : stats.is_cue[suspect_ids].sum()].max(axis=1, initial=0)
        / _QUANTISATION_LEVELS
    )
    contrast_scores = np.sqrt(stats.n_negative) * similarity**4
    contrast_scores[suspect_ids] = 0
    contrast_ids = np.argsort(-contrast_scores, kind="stable")[:n_contrast]
    _fill_quantised_similarities(
        levels[:, len(suspect_ids) :], words.take(contrast_ids), words
    )
    return words.take(np.concatenate([suspect_ids, contrast_ids])), levels


def _fill_quantised_similarities(
    levels: np.ndarray, landmarks: pa.Array, words: pa.Array
) -> None:
    offset = 0
    for block in SubsequenceKernel(landmarks).similarities(words):
        levels[offset : offset + len(block)] = block * _QUANTISATION_LEVELS + 0.5
        offset += len(block)


def _nystrom_projection(kernel: SubsequenceKernel, landmarks: pa.Array) -> np.ndarray:
    """Compute the landmark kernel matrix's inverse square root, dropping near-zero eigenvalues."""
    eigvals, eigvecs = np.linalg.eigh(
        np.vstack(list(kernel.similarities(landmarks))) ** 2
    )
    mask = eigvals > 1e-3
    return (eigvecs[:, mask] / np.sqrt(eigvals[mask])).astype(np.float32)


def _generate_misspellings(cues: pa.Array, rng: np.random.Generator) -> pa.Array:
    """Generate extra one-word positive examples by doubling or inserting a character in cues."""
    variants = []
    for word in filter(None, to_python_strings(cues)):
        for i in rng.integers(len(word), size=_MISSPELLINGS_PER_CUE):
            variants.append(
                word[:i] + rng.choice([word[i], *"xqz0123456789"]) + word[i:]
            )
    return pa.array(variants, pa.large_string())


def _sentence_features(
    words: Words, sentence_ids: np.ndarray, levels: np.ndarray
) -> np.ndarray:
    """Compute the kernel between each selected sentence and each landmark."""
    lengths = np.diff(words.bounds)[sentence_ids]
    codes = words.codes[ranges(words.bounds[sentence_ids], lengths)]
    row_ids = np.repeat(np.arange(len(sentence_ids)), lengths)
    features = np.zeros((len(sentence_ids), levels.shape[1]), np.float32)
    for block in slice_by_size(np.ones(len(codes), np.int64), 256):
        block_rows = np.arange(row_ids[block][0], row_ids[block][-1] + 1)
        membership = (block_rows[:, None] == row_ids[block]).astype(np.float32)
        features[block_rows] += membership @ _KERNEL_BY_LEVEL[levels[codes[block]]]
    return features


def _fit_linear_svm(
    positives: np.ndarray, negatives: np.ndarray, init_weights: np.ndarray
) -> np.ndarray:
    """Return the weights that minimise the L2-regularised squared hinge loss."""

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        loss = _L2_PENALTY * weights @ weights
        gradient = 2 * _L2_PENALTY * weights
        for features, sign in ((positives, 1), (negatives, -1)):
            slack = np.maximum(
                1 - sign * (features @ weights.astype(np.float32) + BIAS), 0
            )
            loss += slack @ slack
            gradient -= 2 * sign * (slack.astype(np.float32) @ features)
        return loss, gradient

    return minimise(objective, init_weights, tolerance=1e-4)
