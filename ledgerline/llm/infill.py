"""Fill-in-the-middle training texts: a text cut in three and written out of order.

A text is a run of units, lines by default. ``regexp_count`` counts them; two numbers drawn
from the row's key say where the middle begins and ends. A pattern made for the row, with
possessive groups of exactly that many units, captures prefix, middle and suffix in one match,
and the replacement writes them in their new order. Possessive groups never go back, so a match
takes time in proportion to the text and no stack, however long the text is.

All work is done by built-in expressions; no row needs any other, so nothing is shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LINES = r"[^\n]*\n|[^\n]+"


@dataclass(frozen=True)
class Marks:
    """What stands before each part. A mark's first character must not come again in any mark:
    then no text beside a mark can complete another one."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self) -> None:
        marks = (self.prefix, self.suffix, self.middle)
        if len(set(marks)) < 3 or not all(marks) or any(a[0] in b[1:] for a in marks for b in marks):
            raise ValueError(f"marks can't be told apart in a text: {marks}")


def draws(key: Column, seed: int, count: int) -> list[Column]:
    """Numbers below 2**32 that depend on the seed and the key alone: pieces of a SHA-256."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), key.cast("string")).cast("binary"), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(count)]


def fill_in_middle(
    df: DataFrame,
    key: str,
    text: str,
    unit: str = LINES,
    seed: int = 7,
    percent: int = 100,
    suffix_first: int = 50,
    marks: Marks = Marks(),
) -> DataFrame:
    """The rows with n (units), form, prefix_chars, middle_chars and output.

    ``percent`` of the texts are cut; of these, ``suffix_first`` percent have the form ``spm``
    (suffix, prefix, middle), the others ``psm``. The rest stay as they are, form ``plain``, as
    do texts that are empty, null (taken as empty) or contain a mark; their two lengths are null.
    Lengths are in code points. ``unit`` must match all of every text, piece by piece.

    Each row is worked on by itself, so repeated rows give equal results. A null key draws like
    the text ``null``. Columns of ``df`` named like an added one give way to it.
    """
    quoted = {c: F.col(f"`{c.replace('`', '``')}`") for c in df.columns}
    added = ("n", "form", "prefix_chars", "middle_chars", "output")
    kept = [c for c in df.columns if c.lower() not in added]
    row = df.select(
        F.struct(*[quoted[c] for c in kept]).alias("_row") if kept else F.lit(None).alias("_row"),
        F.coalesce(quoted[text].cast("string"), F.lit("")).alias("_text"),
        F.array(*draws(F.coalesce(quoted[key].cast("string"), F.lit("null")), seed, 4)).alias("_h"),
    ).withColumn("n", F.regexp_count("_text", F.lit(unit)).cast("long"))
    first, second = (F.pmod(F.col("_h")[i], F.col("n") + 1) for i in (0, 1))
    marked = F.lit(False)
    for mark in (marks.prefix, marks.suffix, marks.middle):
        marked = marked | F.contains("_text", F.lit(mark))
    plain = (F.col("_text") == "") | marked | (F.col("_h")[2] % 100 >= percent)
    form = F.when(plain, "plain").when(F.col("_h")[3] % 100 < suffix_first, "spm").otherwise("psm")
    cut = row.select("*", form.alias("form"), F.least(first, second).alias("_a"), F.greatest(first, second).alias("_b"))
    group = lambda count: F.concat(F.lit(f"((?:{unit}){{"), count.cast("string"), F.lit("}+)"))
    pattern = F.concat(F.lit(r"\A"), group(F.col("_a")), group(F.col("_b") - F.col("_a")), F.lit(r"((?s:.*+))\z"))
    p, s, m = (mark.replace("\\", r"\\").replace("$", r"\$") for mark in (marks.prefix, marks.suffix, marks.middle))
    order = F.when(F.col("form") == "psm", f"{p}$1{s}$3{m}$2").otherwise(f"{s}$3{p}$1{m}$2")
    output = F.when(F.col("form") == "plain", F.col("_text")).otherwise(F.regexp_replace("_text", pattern, order))
    made = cut.select("_row", "n", "form", output.alias("output"))
    parts = parts_of("output", "form", marks)
    return made.select(
        *[F.col("_row")[c].alias(c) for c in kept],
        "n",
        "form",
        F.char_length(parts[0]).cast("long").alias("prefix_chars"),
        F.char_length(parts[1]).cast("long").alias("middle_chars"),
        "output",
    )


def parts_of(output: str, form: str, marks: Marks = Marks()) -> tuple[Column, Column, Column]:
    """Prefix, middle and suffix read back from an output; null if its form is ``plain``."""
    whole, psm = F.col(output), F.col(form) == "psm"
    after = lambda mark: F.substring(whole, F.instr(whole, mark) + len(mark), F.lit(2**31 - 1))
    upto = lambda value, mark: F.substring_index(value, mark, 1)
    cut = F.col(form) != "plain"
    prefix = F.when(psm, upto(after(marks.prefix), marks.suffix)).otherwise(upto(after(marks.prefix), marks.middle))
    suffix = F.when(psm, upto(after(marks.suffix), marks.middle)).otherwise(upto(after(marks.suffix), marks.prefix))
    return F.when(cut, prefix), F.when(cut, after(marks.middle)), F.when(cut, suffix)


def restored(output: str, form: str, marks: Marks = Marks()) -> Column:
    """The text that an output was made from."""
    return F.when(F.col(form) == "plain", F.col(output)).otherwise(F.concat(*[parts_of(output, form, marks)[i] for i in (0, 1, 2)]))
