"""Fill-in-the-middle texts against a plain loop, and read back. All texts are made up."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from ledgerline.llm.infill import Marks, fill_in_middle, restored

TEXTS = [
    None,
    "",
    "one line",
    "\n",
    "\n\n\n",
    "first\nsecond\nthird\nfourth",
    "ends with a break\nlike this\n",
    "costs $1 or \\2\nand \\$3\n{4}\n(5",
    "café 🙂\r\n漢字\u2028same line\nÅ\n",
    "holds <S> itself\nand more",
    "<\n<P\n<M\n>",
    "line of a very long text\n" * 60_000,
    "x" * 1_500_000,
]


def expected(key, text, percent=100, suffix_first=50):
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{key}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= percent:
        return len(units), "plain", None, None, text
    if h[3] % 100 < suffix_first:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("percent", [100, 40])
def test_equals_a_plain_loop_and_reads_back(spark, percent):
    texts = {i: t for i, t in enumerate(TEXTS * 5)}
    df = spark.createDataFrame(list(texts.items()), "id long, body string")
    made = fill_in_middle(df, "id", "body", percent=percent).withColumn("back", restored("output", "form"))
    rows = made.collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == expected(r.id, texts[r.id], percent)
        assert r.back == (texts[r.id] or "")


def test_other_columns_repeated_rows_and_empty_tables(spark):
    rows = [(None, "a\nb", "x", 1), (4, "a\nb", "x", 1), (4, "a\nb", "x", 1)]
    df = spark.createDataFrame(rows, "id long, text string, form string, `n.n` int")
    made = fill_in_middle(df, "id", "text")
    assert made.columns == ["id", "text", "n.n", "n", "form", "prefix_chars", "middle_chars", "output"]
    found = [tuple(r) for r in made.where("id = 4").collect()]
    assert len(found) == 2 and found[0] == found[1]
    assert made.where(F.col("id").isNull()).first().n == 2
    assert fill_in_middle(df.limit(0), "id", "text").count() == 0


def test_marks_that_could_be_confused_are_refused():
    with pytest.raises(ValueError):
        Marks("<P>", "<S><", "<M>")
