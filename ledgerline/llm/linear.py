"""Sparse linear text classifiers: a bounded training sample, follow-the-regularised-leader
training and probability calibration.

A classifier is fitted on the Spark driver from a sample of labelled rows whose size is a
parameter; scoring needs only the weights, which travel to the executors with the task.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.grams import slices

#: Most characters of all texts of a training sample together.
SAMPLE_CHARS = 400_000_000

#: Bytes of text whose features are taken at once; finding them takes over 100 times as much
#: memory.
EXAMPLE_BYTES = 1 << 18

#: (text's index, feature id, value) of every feature found in some texts.
Features = tuple[np.ndarray, np.ndarray, np.ndarray]


def labelled_texts(
    docs: DataFrame, labels: DataFrame, key: str, text: str, label: str, per_class: int,
    sample_chars: int = SAMPLE_CHARS,
) -> tuple[pa.Array, np.ndarray, dict]:
    """(texts, their labels, rows of each label in all) of a sample.

    It has about ``per_class`` texts for each label (all, if there are fewer). A text longer than
    an equal share of ``sample_chars`` isn't learnt from, so the driver never holds much more.

    Rows are picked by a hash of their key, so the sample is the same on every run and at
    every partitioning. Only the picked keys are broadcast; no text is shuffled. Null labels
    and null texts are left out.
    """
    known = labels.where(F.col(label).isNotNull()).select(
        F.col(key).alias("_key"), F.col(label).alias("_label")
    )
    total = {r["_label"]: r["count"] for r in known.groupBy("_label").count().collect()}
    if not total:
        return pa.array([], pa.string()), np.array([]), total
    longest = sample_chars // sum(min(n, per_class) for n in total.values())
    rate = F.create_map(*[F.lit(x) for k, n in total.items() for x in (k, min(per_class / n, 1.0))])
    place = F.pmod(F.xxhash64(F.col("_key"), F.lit("sample")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    # Within each label from 0 to 1, so that every stretch of the sample has all labels.
    picked = known.withColumn("_place", place / rate[F.col("_label")]).where(F.col("_place") <= 1)
    rows = (
        docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
        .where(F.length("_text") <= longest)
        .join(F.broadcast(picked), "_key")
        .select("_text", "_label", "_place")
        .toArrow()
    )
    rows = rows.sort_by([("_place", "ascending"), ("_text", "ascending")]).combine_chunks()
    texts = rows["_text"]
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    return texts, np.array(rows["_label"].to_pylist()), total


@dataclass
class Linear:
    """Weights by class and feature; feature 0 is the bias. One class: log odds of a yes."""

    weights: np.ndarray

    def logits(self, found: Features, n: int, once: bool = False) -> np.ndarray:
        """Log odds of ``n`` texts. With ``once``, a repeated feature counts once, as 1."""
        row, feature, value = found
        if once:
            used = np.any(self.weights[:, feature] != 0, 0)
            pair = np.unique((row[used].astype(np.int64) << 32) | feature[used])
            row, feature, value = pair >> 32, pair & 0xFFFFFFFF, np.ones(len(pair))
        return np.stack(
            [np.bincount(row, w[feature] * value, minlength=n)[:n] + w[0] for w in self.weights], 1
        )

    def compact(self) -> tuple[tuple[int, int], np.ndarray, np.ndarray]:
        """(shape, places of non-zero weights, their values), to send to executors."""
        at = np.flatnonzero(self.weights)
        return self.weights.shape, at, self.weights.ravel()[at].astype(np.float32)

    @staticmethod
    def restore(packed: tuple[tuple[int, int], np.ndarray, np.ndarray]) -> Linear:
        shape, at, values = packed
        weights = np.zeros(shape[0] * shape[1], np.float32)
        weights[at] = values
        return Linear(weights.reshape(shape))


def examples(
    texts: pa.Array, features: Callable[[pa.Array], Features], once: bool = False
) -> list[tuple[np.ndarray, np.ndarray]]:
    """(distinct feature ids, summed values or with ``once`` ones) of each text, and the bias."""
    found = []
    for begin, end in slices(texts, EXAMPLE_BYTES):
        n = end - begin
        row, feature, value = features(texts.slice(begin, n))
        row, feature = np.append(np.arange(n), row), np.append(np.zeros(n, np.int64), feature)
        pair, at = np.unique((row << 32) | feature, return_inverse=True)
        ids = (pair & 0xFFFFFFFF).astype(np.int32)
        if once:
            total = np.broadcast_to(np.float32(1), len(pair))
        else:
            total = np.bincount(at, np.append(np.ones(n), value)).astype(np.float32)
        # The texts share two arrays, so that a large sample is compact in memory.
        cuts = np.searchsorted(pair >> 32, np.arange(n + 1))
        found += [(ids[a:b], total[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]
    return found


def train(
    rows: list[tuple[np.ndarray, np.ndarray]],
    targets: np.ndarray,
    n_features: int,
    rate: float = 0.1,
    l1: float = 1.0,
    l2: float = 1.0,
    epochs: int = 3,
    smooth: float = 1.0,
) -> Linear:
    """Fit by follow-the-regularised-leader with a step size for each weight.

    ``targets`` is rows x classes; one column fits a yes-or-no model by the logistic loss,
    several by the softmax loss. A weight whose accumulated gradient stays within ``l1`` is
    exactly zero; ``l2`` shrinks the others. The bias is not penalised.
    """
    classes = targets.shape[1]
    lead = np.zeros((n_features, classes))
    squares = np.zeros((n_features, classes))

    def current(ids: np.ndarray) -> np.ndarray:
        z, n = lead[ids], squares[ids]
        free = np.where(ids == 0, 0.0, 1.0)[:, None]
        gone = np.maximum(np.abs(z) - l1 * free, 0.0)
        return -np.sign(z) * gone / ((smooth + np.sqrt(n)) / rate + l2 * free)

    for _ in range(epochs):
        for (ids, values), target in zip(rows, targets, strict=True):
            w = current(ids)
            gap = probabilities((values @ w)[None, :])[0] - target
            gradient = values[:, None] * gap
            n = squares[ids]
            grown = n + gradient * gradient
            lead[ids] += gradient - (np.sqrt(grown) - np.sqrt(n)) / rate * w
            squares[ids] = grown
    return Linear(np.ascontiguousarray(current(np.arange(n_features)).T))


def probabilities(logits: np.ndarray) -> np.ndarray:
    """Logistic for one column, softmax for several."""
    if logits.shape[1] == 1:
        return 1.0 / (1.0 + np.exp(-np.clip(logits, -30, 30)))
    e = np.exp(logits - logits.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def log_loss(p: np.ndarray, targets: np.ndarray) -> float:
    p = np.clip(p, 1e-12, 1 - 1e-12)
    if targets.shape[1] == 1:
        return float(-np.mean(targets * np.log(p) + (1 - targets) * np.log(1 - p)))
    return float(-np.mean(np.sum(targets * np.log(p), 1)))


def temperature(logits: np.ndarray, targets: np.ndarray) -> float:
    """The divisor of the logits with the least loss on held-out rows; 1 without rows."""
    if not len(logits):
        return 1.0
    tried = np.geomspace(0.05, 20, 121)
    return float(min(tried, key=lambda t: log_loss(probabilities(logits / t), targets)))


def odds_shift(truth: np.ndarray, total: dict) -> float:
    """What to add to log odds learnt from a sample of labels 0 and 1, as one of them may
    have been sampled more densely than the other."""
    yes = max((truth == 1).sum(), 1)
    return float(np.log(total[1] / total[0] * max(len(truth) - yes, 1) / yes))


def platt(logits: np.ndarray, truth: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """(scale, shift) of held-out log odds that fit their outcomes best.

    Outcomes are smoothed by one row of each kind, so separable rows give finite values.
    """
    yes = truth.sum()
    t = np.where(truth > 0, (yes + 1) / (yes + 2), 1 / (len(truth) - yes + 2))
    spread = float(np.std(logits)) or 1.0
    x = np.stack([logits / spread, np.ones_like(logits)], 1)
    loss = lambda w: log_loss(probabilities((x @ w)[:, None]), t[:, None]) + 1e-4 * (w @ w)
    w = np.zeros(2)
    for _ in range(steps):
        p = probabilities((x @ w)[:, None])[:, 0]
        curve = x.T @ (x * (p * (1 - p))[:, None]) / len(x) + 2e-4 * np.eye(2)
        step = np.linalg.solve(curve, x.T @ (p - t) / len(x) + 2e-4 * w)
        while loss(w - step) > loss(w) and np.abs(step).max() > 1e-6:
            step = step / 2
        w = w - step
    return float(w[0]) / spread, float(w[1])
