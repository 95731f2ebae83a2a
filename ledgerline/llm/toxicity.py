"""Toxicity scores: logistic regression over hashed word n-grams and skip-grams.

Words are runs of letters and digits, A-Z in lower case. Single words, pairs of neighbours
and pairs with one word between them are hashed into a fixed number of features; a feature
counts once a text, however long the text is. Training keeps a step size for each weight and
an L1 penalty that leaves a few hundred weights, which travel to the executors with the
tasks. A held-out part of the sample turns log odds into probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, DoubleType, StructField, StructType

from ledgerline.llm import linear
from ledgerline.llm.grams import NOT_LETTERS_OR_DIGITS, Texts, buckets, map_texts, spans

FEATURE_BITS = 20
N_FEATURES = (1 << FEATURE_BITS) + 1
#: (words in the gram, words left out after the first)
GRAMS = ((1, 0), (2, 0), (2, 1))
THRESHOLD = 0.3


def features(column: pa.Array) -> linear.Features:
    words = spans(Texts.of(column).lower_ascii(), NOT_LETTERS_OR_DIGITS)
    found = [words.ngrams(n, skip) for n, skip in GRAMS]
    row = np.concatenate([words.row[first] for first, _ in found])
    hashes = np.concatenate([h for _, h in found])
    return row, buckets(hashes, FEATURE_BITS), np.ones(len(row))


@dataclass
class ToxicityModel:
    weights: tuple
    scale: float
    shift: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is toxic."""
        found = features(texts)
        logits = linear.Linear.restore(self.weights).logits(found, len(texts), once=True)
        return linear.probabilities(logits * self.scale + self.shift)[:, 0]


def fit(
    docs: DataFrame, labels: DataFrame, key: str, text: str, label: str, per_class: int = 5000
) -> ToxicityModel:
    """Learn from about ``per_class`` toxic (label 1) and as many other texts (label 0).

    Without labelled texts of both kinds every text scores 0.
    """
    texts, truth, total = linear.labelled_texts(docs, labels, key, text, label, per_class)
    if len(set(truth.tolist())) < 2:
        return ToxicityModel(linear.Linear(np.zeros((1, 1 << FEATURE_BITS))).compact(), 1.0, -30.0)
    rows = linear.examples(texts, features, once=True)
    target = (truth == 1).astype(float)[:, None]
    cut = max(len(rows) * 4 // 5, 1)
    # The penalty grows like the summed gradients of a word that tells nothing.
    settings = {"rate": 1.0, "l1": 0.4 * len(rows) ** 0.5, "l2": 0.1, "epochs": 5}
    model = linear.train(rows[:cut], target[:cut], N_FEATURES, **settings)
    logits = np.array([model.weights[0][ids].sum() for ids, _ in rows[cut:]])
    scale, shift = linear.platt(logits, target[cut:, 0])
    return ToxicityModel(model.compact(), scale, shift + linear.odds_shift(truth, total))


def score(df: DataFrame, text: str, keep: list[str], model: ToxicityModel) -> DataFrame:
    """The ``keep`` columns and ``score``, the probability that the text is toxic.

    Null and empty texts score as a text without words. A kept column named ``score`` gives
    way to the new one.
    """
    added = StructType([StructField("score", DoubleType())])
    return map_texts(df, text, keep, added, lambda texts: [model.score(texts)])


def drop_toxic(df: DataFrame, text: str, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The rows, with all their columns, that score below ``threshold``."""
    added = StructType([StructField("_clean", BooleanType())])
    return map_texts(df, text, df.columns, added, lambda texts: [model.score(texts) < threshold], 0)
