"""Language identification: sparse multinomial logistic regression on TF-IDF weighted
character n-grams.

N-grams of two and three letters run over the text in lower case, with everything that is no
letter reduced to a word boundary; they are hashed into a fixed number of features, weighted by
their share of the text and their rarity among all texts that may be learnt from. Training is
follow-the-regularised-leader with an elastic-net penalty; a temperature fitted on held-out
rows calibrates the probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from ledgerline.llm import linear
from ledgerline.llm.grams import Texts, buckets, character_grams, characters, map_texts, slices

FEATURE_BITS = 17
N_FEATURES = (1 << FEATURE_BITS) + 1
GRAM_SIZES = (2, 3)
#: Prediction for a text without any letter.
UNDETERMINED = "und"
#: Lifts shares of a text, which are tiny, to values that training steps suit.
_LIFT = 100.0
_ASCII_LETTER = np.array([chr(b).isalpha() for b in range(128)])


def features(column: pa.Array) -> linear.Features:
    """Hashed character n-grams; the values of a text sum to a constant."""
    texts = Texts.of(pc.utf8_lower(column))
    codes, offsets = characters(texts)
    letter = codes >= 128
    letter[~letter] = _ASCII_LETTER[codes[~letter]]
    codes = np.where(letter, codes, 0).astype(np.uint64)
    found = [character_grams(codes, offsets, n) for n in GRAM_SIZES]
    row, hashes = (np.concatenate(x) for x in zip(*found, strict=True))
    count = np.bincount(row, minlength=len(texts))
    return row, buckets(hashes, FEATURE_BITS), _LIFT / count[row]


@dataclass
class LanguageModel:
    languages: list[str]
    weights: tuple

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """(language, its probability) of each text."""
        found = features(texts)
        if self.languages:
            p = linear.probabilities(linear.Linear.restore(self.weights).logits(found, len(texts)))
        else:
            p = np.zeros((len(texts), 1))
        named = np.array(self.languages or [UNDETERMINED], object)[p.argmax(1)]
        score = p.max(1)
        for i, text in enumerate(texts.to_pylist()):
            if text is None or not any(map(str.isalpha, text)):
                named[i], score[i] = UNDETERMINED, 0.0
        return named.tolist(), score


def feature_rarity(docs: DataFrame, text: str) -> np.ndarray:
    """The inverse document frequency of each feature, counted over all non-null texts.

    Each task sends one row for each feature it met, so the counts stay small at any size.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding = np.zeros(N_FEATURES, np.int64)
        for batch in batches:
            column = batch.column(0)
            for begin, end in slices(column):
                row, feature, _ = features(column.slice(begin, end - begin))
                pair = np.unique((row.astype(np.int64) << 32) | feature.astype(np.int64))
                holding += np.bincount(pair & 0xFFFFFFFF, minlength=N_FEATURES)
                holding[0] += end - begin
        met = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(holding[met])], names=["feature", "texts"])

    texts = docs.select(F.col(text).alias("_text")).where(F.col("_text").isNotNull())
    counted = texts.mapInArrow(count, "feature long, texts long").groupBy("feature").agg(F.sum("texts").alias("texts"))
    found = counted.toArrow()
    holding = np.zeros(N_FEATURES)
    holding[found["feature"].to_numpy()] = found["texts"].to_numpy()
    return 1.0 + np.log((1 + holding[0]) / (1 + holding))


def fit(docs: DataFrame, key: str, text: str, label: str, per_class: int = 1500) -> LanguageModel:
    """Learn the non-null values of ``label`` from about ``per_class`` texts of each.

    How rare a feature is comes from all texts with such a value.
    """
    texts, truth, _ = linear.labelled_texts(docs, docs, key, text, label, per_class)
    languages = sorted(set(truth.tolist()))
    if len(languages) < 2:
        return LanguageModel(languages, linear.Linear(np.zeros((1, 1 << FEATURE_BITS))).compact())
    rarity = feature_rarity(docs.where(F.col(label).isNotNull()), text)
    rows = [(ids, values * rarity[ids]) for ids, values in linear.examples(texts, features)]
    target = (truth[:, None] == np.array(languages)).astype(float)
    cut = max(len(rows) * 4 // 5, 1)
    settings = {"rate": 0.5, "l1": 0.05, "l2": 0.05, "epochs": 2}
    model = linear.train(rows[:cut], target[:cut], N_FEATURES, **settings)
    logits = np.array([model.weights[:, ids] @ values for ids, values in rows[cut:]])
    model.weights *= rarity / linear.temperature(logits, target[cut:])
    return LanguageModel(languages, model.compact())


def predict(df: DataFrame, text: str, keep: list[str], model: LanguageModel) -> DataFrame:
    """The ``keep`` columns, ``lang_pred`` and ``score``, the probability of that language.

    A text that is null or has no letter is ``und`` with score 0. Of languages with the same
    probability, the first by name is named.
    """
    added = StructType([StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return map_texts(df, text, keep, added, lambda texts: list(model.predict(texts)))
