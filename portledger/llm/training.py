"""Shared training utilities for text classifiers: bounded sampling and an L-BFGS optimiser."""

from collections import deque
from collections.abc import Callable
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portledger.llm.corpus import select_id_and_text
from portledger.workspace import materialize

MAX_TRAINING_ROWS = 6_000
MAX_TRAINING_BYTES = 12 << 20
_MAX_CLASSES = 100
# Maximum fraction of the sample's byte budget that a single text may use.
_MAX_TEXT_FRACTION = 1 / 8
_HELD_OUT_FOLDS = 5


class TrainingSample(NamedTuple):
    """Texts, labels and sample weights (mean 1) that restore the original class distribution."""

    texts: pa.Array
    labels: np.ndarray
    weights: np.ndarray


def held_out() -> Column:
    """Return True for `doc_id`s in the deterministic 20% evaluation split, and for null ids."""
    fold = F.crc32(F.col("doc_id").cast("string")) % _HELD_OUT_FOLDS
    return F.coalesce(fold == 0, F.lit(True))


def draw_balanced_sample(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int,
    max_bytes: int,
    preprocess: Callable[[Column], Column] = lambda text: text,
) -> TrainingSample:
    """Sample at most `max_rows` full texts and `max_bytes` in total, balanced by `label`.

    Sampling is deterministic on `doc_id`. Null ids and labels are ignored. If an id has multiple
    labels or texts, the maximum is used. `preprocess` is applied only to the sampled texts.
    """
    labels = labels.select(F.col("doc_id").cast("bigint"), "label").dropna()
    labels = labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    class_counts = dict(labels.groupBy("label").count().take(_MAX_CLASSES + 1))
    if len(class_counts) > _MAX_CLASSES:
        raise ValueError(f"labels must have at most {_MAX_CLASSES} different values")
    if not class_counts:
        return TrainingSample(pa.array([], pa.string()), np.zeros(0), np.zeros(0))

    rates = {
        label: min(1.0, max_rows / len(class_counts) / n)
        for label, n in class_counts.items()
    }
    rate = F.create_map(*map(F.lit, chain.from_iterable(rates.items())))[F.col("label")]
    draw = (F.xxhash64("doc_id") / 2.0**64 + 0.5) / rate
    candidates = (
        labels.withColumn("draw", draw)
        .filter("draw <= 1")
        .orderBy("draw")
        .limit(max_rows)
    )
    texts = materialize(
        select_id_and_text(docs)
        .filter(F.octet_length("text") <= max_bytes * _MAX_TEXT_FRACTION)
        .join(F.broadcast(candidates), "doc_id")
        .groupBy("doc_id", "draw", "label")
        .agg(preprocess(F.max("text")).alias("text")),
        "training-sample",
    )
    sizes = (
        texts.select("draw", F.octet_length("text").alias("size"))
        .toArrow()
        .sort_by("draw")
    )
    draws_in_budget = sizes["draw"].to_numpy()[
        np.cumsum(sizes["size"].to_numpy()) <= max_bytes
    ]
    sample = (
        texts.filter(F.col("draw") <= float(draws_in_budget.max(initial=0)))
        .toArrow()
        .sort_by("draw")
    )

    targets = sample["label"].to_numpy()
    classes, inverse, counts = np.unique(
        targets, return_inverse=True, return_counts=True
    )
    priors = np.array([class_counts[label] for label in classes.tolist()]) / sum(
        class_counts.values()
    )
    return TrainingSample(
        sample["text"].combine_chunks(),
        targets,
        (priors * len(targets) / counts)[inverse],
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -values))


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    initial_params: np.ndarray,
    max_iterations: int = 100,
    tolerance: float = 1e-6,
) -> np.ndarray:
    """Find the minimiser of a smooth function with L-BFGS. `objective` returns (loss, gradient)."""
    params, history = initial_params, deque(maxlen=8)
    loss, gradient = objective(params)
    for _ in range(max_iterations):
        step = -_apply_inverse_hessian(history, gradient)
        for _ in range(40):
            new_loss, new_gradient = objective(params + step)
            if new_loss <= loss + 1e-4 * (gradient @ step):
                break
            step /= 2
        else:
            break
        grad_delta = new_gradient - gradient
        if step @ grad_delta > 0:
            history.append((step, grad_delta, step @ grad_delta))
        improvement = loss - new_loss
        params = params + step
        loss = new_loss
        gradient = new_gradient
        if improvement <= tolerance * abs(loss):
            break
    return params


def _apply_inverse_hessian(history: deque, gradient: np.ndarray) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_delta, curvature in reversed(history):
        alphas.append(step @ direction / curvature)
        direction -= alphas[-1] * grad_delta
    _, grad_delta, curvature = history[-1]
    direction *= curvature / (grad_delta @ grad_delta)
    for step, grad_delta, curvature in history:
        direction += (alphas.pop() - grad_delta @ direction / curvature) * step
    return direction
