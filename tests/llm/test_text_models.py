"""Quality, toxicity and language models: exact counts against plain Python, predictions on
rows that the models did not see, and odd input. All texts are made up for the tests."""

import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from ledgerline.llm import language, linear, quality, toxicity
from ledgerline.llm.grams import SPACES, Texts, spans

ODD = ["", None, " ", "\n\n", "a", "x y\x0bz\x1cq", "é è ü", "ab " * 3000, "one two\none two\n\none two", "#* $ <b>"]
DOCS = "doc_id long, text string, lang string, score string"


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    seen, repeated_lines = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeated_lines += line in seen
            seen.add(line)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    marked = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)} if len(windows) < 500 else set(range(len(words)))
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated_lines, len(marked)]


def test_counts_equal_plain_python():
    rng = random.Random(1)
    texts = ODD + ["".join(rng.choices(["a", "b", " ", "\n", "é", "#"], k=rng.randrange(60))) for _ in range(300)]
    found = quality.counts(pa.array(texts))
    assert [list(map(int, row)) for row in zip(*found.values())] == [plain_counts(t) for t in texts]


def test_word_hashes_tell_words_apart_across_texts():
    words = spans(Texts.of(pa.array(["a b", "b a ab"]).slice(0)), SPACES)
    assert words.hash[0] == words.hash[3] and words.hash[1] == words.hash[2]
    assert len(set(words.hash.tolist())) == 3


def sample(spark, rows, schema=DOCS):
    return spark.createDataFrame(rows, schema)


def words(rng, kinds, n):
    return " ".join("".join(rng.choices(kinds, k=3)) for _ in range(n))


def test_language_of_unseen_texts(spark):
    rng = random.Random(2)
    kinds = {"aa": ["ka", "lo", "mi"], "bb": ["thr", "eng", "ost"], "cc": ["ñu", "çe", "ão"]}
    rows = [(i, words(rng, kinds[x], 40), x, "old") for i, x in enumerate(list(kinds) * 60)]
    model = language.fit(sample(spark, rows[:120]), "doc_id", "text", "lang")
    odd = [(1000 + i, t, None, "old") for i, t in enumerate([None, "", "12 34 !", "…"])]
    found = language.predict(sample(spark, rows[120:] + odd), "text", ["doc_id", "lang", "score"], model)
    assert found.columns == ["doc_id", "lang", "lang_pred", "score"]
    for r in found.collect():
        assert r.lang_pred == (r.lang or "und") and 0 <= r.score <= 1


def test_toxicity_of_unseen_texts(spark):
    rng = random.Random(3)
    # Harmless stand-ins for the words that mark a toxic text.
    marks = ["grumf", "snarl", "blarg"]
    rows = []
    for i in range(600):
        text = words(rng, ["an", "er", "to", "li", "su"], 60)
        rows.append((i, text + (" " + " ".join(rng.choices(marks, k=3)) if i % 4 == 0 else ""), "x", "old"))
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")
    docs = sample(spark, rows)
    model = toxicity.fit(docs, labels, "doc_id", "text", "toxic")
    found = {r.doc_id: r.score for r in toxicity.score(docs, "text", ["doc_id"], model).collect()}
    assert np.mean([(found[i] >= toxicity.THRESHOLD) == (i % 4 == 0) for i in range(400, 600)]) > 0.97
    clean = toxicity.drop_toxic(docs, "text", model)
    assert clean.columns == docs.columns and 430 <= clean.count() <= 460


def test_quality_of_unseen_texts(spark):
    rng = random.Random(4)
    rows = []
    for i in range(400):
        text = words(rng, ["an", "er", "to", "li", "su", "ro", "me"], 80)
        rows.append((i, text.upper().replace(" ", "!! ") if i % 4 == 0 else text, "x", "old"))
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(300)], "doc_id long, quality int")
    docs = sample(spark, rows + [(900 + i, t, "x", "old") for i, t in enumerate(ODD)])
    model = quality.fit(docs, labels, "doc_id", "text", "quality")
    found = {r.doc_id: r for r in quality.judge(docs, "text", ["doc_id", "score"], model).collect()}
    assert np.mean([found[i].kept == (i % 4 != 0) for i in range(300, 400)]) > 0.97
    assert not any(found[900 + i].kept for i in range(len(ODD)))
    assert {r.doc_id for r in quality.drop_poor(docs, "text", model).collect()} == {i for i, r in found.items() if r.kept}


def test_quality_takes_little_memory_on_long_columns(spark):
    class Measured(quality.QualityModel):
        def judge(self, texts):
            tracemalloc.start()
            found = super().judge(texts)
            megabytes = tracemalloc.get_traced_memory()[1] / 1e6
            tracemalloc.stop()
            return found | {"score": np.full(len(texts), megabytes), "kept": np.full(len(texts), megabytes < 100)}

    nothing = linear.Linear(np.zeros((1, quality.N_FEATURES))).compact()
    docs = spark.range(0, 1000, 1, 1).selectExpr("id", "repeat(concat('word', id, ' '), 500) AS text")
    found = quality.judge(docs, "text", ["id"], Measured(nothing, 1.0, 0.0)).agg({"score": "max"}).first()[0]
    assert 0 < found < 100
    assert quality.drop_poor(docs, "text", Measured(nothing, 1.0, 0.0)).count() == 1000


@pytest.mark.parametrize("rows", [[], [(1, "some words", None, None)]])
def test_models_without_labels(spark, rows):
    docs = sample(spark, rows)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    good = quality.fit(docs, labels, "doc_id", "text", "quality")
    toxic = toxicity.fit(docs, labels, "doc_id", "text", "toxic")
    lang = language.fit(docs, "doc_id", "text", "lang")
    assert quality.judge(docs, "text", ["doc_id"], good).count() == len(rows)
    assert all(r.score < 0.01 for r in toxicity.score(docs, "text", ["doc_id"], toxic).collect())
    assert all(r.lang_pred == "und" for r in language.predict(docs, "text", ["doc_id"], lang).collect())


def test_calibration_brings_odds_back():
    rng = np.random.default_rng(5)
    truth = (rng.random(5000) < 0.3).astype(float)
    logits = 8 * (truth - 0.5) + rng.normal(0, 4, 5000)
    scale, shift = linear.platt(logits, truth)
    p = linear.probabilities((logits * scale + shift)[:, None])[:, 0]
    for low in (0.1, 0.4, 0.7):
        near = (p > low) & (p < low + 0.2)
        assert abs(p[near].mean() - truth[near].mean()) < 0.08


def test_training_samples_are_bounded_in_characters(spark):
    # Made-up texts: nine short ones and a very long one.
    rows = [(i, "word " * (100_000 if i == 3 else 10), i % 2) for i in range(10)]
    docs = spark.createDataFrame(rows, "id long, text string, label int")
    every, *_ = linear.labelled_texts(docs, docs, "id", "text", "label", 100)
    short, truth, total = linear.labelled_texts(docs, docs, "id", "text", "label", 100, sample_chars=5_000)
    assert len(every) == 10 and len(short) == len(truth) == 9 and total == {0: 5, 1: 5}
    assert sum(map(len, short.to_pylist())) <= 5_000
