"""Document quality: fixed rules on words and lines, then a classifier trained on labelled
quality.

The rules count words, symbols and repetition exactly, over whole texts. The classifier is a
logistic regression over hashed words, word pairs and character n-grams in their original
case, each weighted by its share of the text, with probabilities calibrated on held-out rows.
All of it runs over Arrow batches with numpy; thresholds are fixed parameters.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, DoubleType, LongType, StructField, StructType

from ledgerline.llm import linear
from ledgerline.llm.grams import SPACES, Texts, buckets, character_grams, characters, map_texts, mix, spans

FEATURE_BITS = 18
N_FEATURES = (1 << FEATURE_BITS) + 1
WORD_GRAMS = (1, 2)
CHARACTER_GRAMS = (2, 3)
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
NEWLINE = np.arange(256) == 10

MIN_WORDS = 50
#: Per cent of a text's words that may lie in repeated three-word windows.
MAX_REPEATED = 50
#: Texts whose probability of good quality is below this are rejected.
THRESHOLD = 0.5
_LIFT = 30.0


def features(column: pa.Array) -> linear.Features:
    texts = Texts.of(column)
    words = spans(texts, SPACES)
    codes, offsets = characters(texts)
    found = [(words.row[first], hashes) for first, hashes in map(words.ngrams, WORD_GRAMS)]
    found += [character_grams(codes, offsets, n) for n in CHARACTER_GRAMS]
    value = [(_LIFT / np.maximum(np.bincount(row, minlength=len(texts)), 1))[row] for row, _ in found]
    row, hashes = (np.concatenate(x) for x in zip(*found, strict=True))
    return row, buckets(hashes, FEATURE_BITS), np.concatenate(value)


def _again(row: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which items occur more than once in their row, and which of them are not the first."""
    own = mix(hashes + row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(own, kind="stable")
    same = own[order][1:] == own[order][:-1]
    many, later = np.zeros(len(own), bool), np.zeros(len(own), bool)
    many[order[1:][same]] = many[order[:-1][same]] = later[order[1:][same]] = True
    return many, later


def counts(column: pa.Array) -> dict[str, np.ndarray]:
    """Words, their characters, symbols, repeated lines and repeated words of each text.

    Words are runs of anything but ASCII white space. A repeated line has a word and equals an
    earlier line of its text. Repeated words lie in a window of three words that the text has
    twice or more, its first occurrence included. A null text has none of these.
    """
    texts = Texts.of(column)
    n = len(texts)
    words = spans(texts, SPACES)
    per_text = lambda row, weights=None: np.bincount(row, weights, minlength=n)[:n].astype(np.int64)
    begins = (texts.data & 0xC0) != 0x80

    def marked(mark: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate(([0], np.cumsum(mark)))[texts.offsets])

    lines = spans(texts, NEWLINE)
    wordy = np.searchsorted(words.start, lines.end) > np.searchsorted(words.start, lines.start)
    _, later = _again(lines.row[wordy], lines.hash[wordy])
    first, windows = words.ngrams(3)
    many, _ = _again(words.row[first], windows)
    repeated = np.zeros(len(words.hash) + 2, bool)
    for k in range(3):
        repeated[first[many] + k] = True
    return {
        "n_words": per_text(words.row),
        "word_chars": marked(begins & ~SPACES[texts.data]),
        "n_symbols": marked(SYMBOLS[texts.data]),
        "n_dup_lines": per_text(lines.row[wordy][later]),
        "n_repeat_words": per_text(words.row[repeated[: len(words.hash)]]),
    }


@dataclass
class QualityModel:
    weights: tuple
    scale: float
    shift: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is of good quality."""
        logits = linear.Linear.restore(self.weights).logits(features(texts), len(texts))
        return linear.probabilities(logits * self.scale + self.shift)[:, 0]

    def judge(self, texts: pa.Array) -> dict[str, np.ndarray]:
        found = counts(texts)
        failed = (found["n_words"] < MIN_WORDS) | (
            100 * found["n_repeat_words"] > MAX_REPEATED * found["n_words"]
        )
        score = self.score(texts)
        return found | {"base_failed": failed, "score": score, "kept": ~failed & (score >= THRESHOLD)}


def fit(
    docs: DataFrame, labels: DataFrame, key: str, text: str, label: str, per_class: int = 2500
) -> QualityModel:
    """Learn from about ``per_class`` good (label 1) and as many poor texts (label 0).

    Without labelled texts of both kinds the classifier accepts every text.
    """
    texts, truth, total = linear.labelled_texts(docs, labels, key, text, label, per_class)
    if len(set(truth.tolist())) < 2:
        return QualityModel(linear.Linear(np.zeros((1, 1 << FEATURE_BITS))).compact(), 1.0, 30.0)
    rows = linear.examples(texts, features)
    target = (truth == 1).astype(float)[:, None]
    cut = max(len(rows) * 4 // 5, 1)
    settings = {"rate": 0.5, "l1": 0.01, "l2": 0.05, "epochs": 3}
    model = linear.train(rows[:cut], target[:cut], N_FEATURES, **settings)
    logits = np.array([model.weights[0][ids] @ values for ids, values in rows[cut:]])
    scale, shift = linear.platt(logits, target[cut:, 0])
    return QualityModel(model.compact(), scale, shift + linear.odds_shift(truth, total))


_LONGS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
VERDICT = StructType(
    [StructField(c, LongType()) for c in _LONGS]
    + [StructField("base_failed", BooleanType()), StructField("score", DoubleType()), StructField("kept", BooleanType())]
)


def judge(df: DataFrame, text: str, keep: list[str], model: QualityModel) -> DataFrame:
    """The ``keep`` columns with the counts, ``base_failed``, ``score`` and ``kept``.

    Null and empty texts have no words and so fail. A kept column named like one of the new
    ones gives way to it.
    """
    work = lambda texts: list(model.judge(texts).values())
    return map_texts(df, text, keep, VERDICT, work, most=linear.EXAMPLE_BYTES)


def drop_poor(df: DataFrame, text: str, model: QualityModel) -> DataFrame:
    """The rows, with all their columns, that pass the rules and the classifier."""
    added = StructType([StructField("_kept", BooleanType())])
    work = lambda texts: [model.judge(texts)["kept"]]
    return map_texts(df, text, df.columns, added, work, 0, most=linear.EXAMPLE_BYTES)
