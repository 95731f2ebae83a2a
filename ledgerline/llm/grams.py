"""Hashes of words and n-grams for a whole Arrow column at once, with numpy.

The texts of a column lie one after the other in one byte buffer. A running sum of
``byte * P**position`` (mod 2**64) gives the polynomial hash of any span as a difference of
two sums, shifted back to position zero by a power of P's inverse, so all words of all
texts are hashed in a few passes without a Python step per text or per word. N-grams
combine the hashes of neighbouring words in the same way as a rolling hash.

Memory is about 50 bytes for each byte of text in a slice; :func:`map_texts` cuts columns
into slices of two megabytes or what its caller asks for, so only a single text longer than
that needs more.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

SLICE_BYTES = 2 << 20
_P = 0x9E3779B97F4A7C15
_powers: dict[int, np.ndarray] = {}

#: Byte tables: true where a byte ends a word.
SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
NOT_LETTERS_OR_DIGITS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def powers(base: int, n: int) -> np.ndarray:
    """base**0 ... base**(n-1) mod 2**64; kept for the next call in this process."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        known = np.cumprod(steps, dtype=np.uint64)
        if len(known) <= 2 * SLICE_BYTES:
            _powers[base] = known
    return known[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def buckets(h: np.ndarray, bits: int) -> np.ndarray:
    """Feature ids 1 to 2**bits from hashes; 0 is left for a bias."""
    return (h >> np.uint64(64 - bits)).astype(np.int64) + 1


@dataclass
class Texts:
    """Texts as one byte buffer; text i is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def of(column: pa.Array) -> Texts:
        """From a string column; a null counts as an empty text."""
        column = column.cast(pa.large_string()).fill_null("")
        _, offsets, data = column.buffers()
        ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
        if data is None or len(ends) == 0:
            return Texts(np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64))
        return Texts(np.frombuffer(data, np.uint8)[ends[0] : ends[-1]], ends - ends[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def lower_ascii(self) -> Texts:
        """With A-Z in lower case."""
        capital = (self.data >= 65) & (self.data <= 90)
        return Texts(self.data + capital.astype(np.uint8) * np.uint8(32), self.offsets)


@dataclass
class Spans:
    """Spans of a buffer in order: their text's index, byte range and hash."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray

    def ngrams(self, n: int, skip: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """(index of the first span, hash) of each run of ``n`` spans within one text.

        With ``skip``, that many spans between the first and the second are left out.
        """
        last = n - 1 + skip
        size = max(len(self.hash) - last, 0)
        total = self.hash[:size] + np.uint64(n + 64 * skip)
        for k in range(1, n):
            total = total * np.uint64(_P) + self.hash[k + skip : k + skip + size]
        first = np.flatnonzero(self.row[:size] == self.row[last : last + size])
        return first, mix(total[first])


def spans(texts: Texts, ends_word: np.ndarray) -> Spans:
    """The maximal runs of bytes that ``ends_word`` does not mark, within each text."""
    data, offsets = texts.data, texts.offsets
    n = len(data)
    inside = ~ends_word[data]
    first = np.zeros(n + 1, bool)  # a text begins at this byte
    first[offsets] = True
    before = np.concatenate(([False], inside)) & ~first
    start = np.flatnonzero(inside & ~before[:n])
    after = np.concatenate((inside[1:], [False])) if n else inside
    end = np.flatnonzero(inside & ~(after & ~first[1:])) + 1
    count = np.diff(np.searchsorted(start, offsets))
    row = np.repeat(np.arange(len(texts)), count)
    return Spans(row, start, end, span_hash(data, start, end))


def span_hash(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of ``data[start:end]``, equal for equal bytes wherever they lie."""
    n = len(data)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(_P, n), out=sums[1:])
    shift = powers(pow(_P, -1, 1 << 64), n + 1)[start]
    return mix((sums[end] - sums[start]) * shift)


def characters(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """(code points of all texts, their offsets)."""
    codes = np.frombuffer(texts.data.tobytes().decode().encode("utf-32-le"), np.uint32)
    begins = np.concatenate(([0], np.cumsum((texts.data & 0xC0) != 0x80)))
    return codes, begins[texts.offsets]


def character_grams(codes: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(text's index, hash) of each run of ``n`` (at most 3) characters within one text."""
    size = max(len(codes) - n + 1, 0)
    gram = np.zeros(size, np.uint64)
    for k in range(n):
        gram = (gram << np.uint64(21)) | codes[k : k + size]
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    within = row[:size] == row[n - 1 : n - 1 + size]
    return row[:size][within], (gram[within] + np.uint64(n)) * np.uint64(_P)


def slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges holding about ``most`` bytes of text each, at least one row."""
    offsets = Texts.of(column).offsets
    begin = 0
    while begin < len(column):
        end = int(np.searchsorted(offsets, offsets[begin] + most, "right")) - 1
        end = min(max(end, begin + 1), len(column))
        yield begin, end
        begin = end


def map_texts(
    df: DataFrame,
    text: str,
    keep: list[str],
    added: StructType,
    work: Callable[[pa.Array], list],
    where: int | None = None,
    most: int = SLICE_BYTES,
) -> DataFrame:
    """The ``keep`` columns of ``df`` and those that ``work`` derives from each text.

    ``work`` gets a slice of the text column and returns one array per field of ``added``.
    A kept column with the name of an added one gives way to it. With ``where``, only rows
    whose added column of that index is true stay, without that column. A slice has about
    ``most`` bytes of text, which bounds the memory that ``work`` takes.
    """
    fields = [f for i, f in enumerate(added) if i != where]
    taken = {f.name.lower() for f in fields}
    kept = [c for c in keep if c.lower() not in taken]
    names = [*kept, *(f.name for f in fields)]
    quoted = [F.col(f"`{c.replace('`', '``')}`") for c in [*kept, text]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.num_columns - 1)
            for begin, end in slices(texts, most):
                found = [pa.array(x) for x in work(texts.slice(begin, end - begin))]
                same = [batch.column(i).slice(begin, end - begin) for i in range(len(kept))]
                stay = found.pop(where) if where is not None else None
                out = pa.RecordBatch.from_arrays([*same, *found], names=names)
                yield out if stay is None else out.filter(stay)

    schema = StructType([StructField(c, df.schema[c].dataType) for c in kept] + fields)
    return df.select(*quoted[:-1], quoted[-1].alias("_text")).mapInArrow(run, schema)
