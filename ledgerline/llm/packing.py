"""Packing tokenized documents into training sequences of several context sizes.

Every document becomes token ids with an end token. Whole windows of the longest context are
cut off first; what remains of a document goes to the tier of the shortest context that holds
it. Tiers are packed from the longest to the shortest: the longest pieces open a window, the
best-fitting pieces of the same or shorter tiers fill it, and a cut closes the last gap, so
windows are full and nothing is padded. Windows of one tier are dealt to step groups so that
the groups need about the same attention work.

Each task packs the documents it reads, in bounded batches, so nothing is shuffled. The few
tokens left at a task's end go to windows of ever smaller powers of two.
"""

from __future__ import annotations

import re
from bisect import bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType
from tokenizers import Tokenizer

CONTEXTS = (4096, 2048, 1024, 512)
END_ID = 2
#: Windows of a step group: what a training step reads at once.
STEP_WINDOWS = 32
#: Tokens that are packed together.
POOL_TOKENS = 4_000_000
#: Words whose ids a Python worker remembers.
KNOWN_WORDS = 600_000

#: A word of ASCII and Latin-1 letters with punctuation after it.
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,!?;:|#*$%&]*)")
_PRINTED = {*range(33, 127), *range(161, 173), *range(174, 256)}


class WordIds(dict):
    """Token ids (little-endian unsigned 32 bits) of words, remembered.

    For tokenizers that drop white space, so a text's ids are those of its words one after the
    other. Plain words take a short cut past the normaliser: letters in lower case and
    punctuation are separate pieces for the model.
    """

    def __init__(self, path: str):
        super().__init__()
        self._tokenizer = Tokenizer.from_file(path)
        self._pieces: dict[str, bytes] = {}
        unprinted = (chr(256 + i) for i in range(256))
        #: The characters that stand for bytes in byte-level models.
        self._characters = [chr(b) if b in _PRINTED else next(unprinted) for b in range(256)]

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= KNOWN_WORDS:
            self.clear()
            self._pieces.clear()
        text = word.decode()
        plain = _PLAIN.fullmatch(text)
        if plain:
            ids = self._piece(plain[1].lower()) + (self._piece(plain[2]) if plain[2] else b"")
        else:
            ids = _packed(self._tokenizer.encode(text, add_special_tokens=False).ids)
        self[word] = ids
        return ids

    def _piece(self, piece: str) -> bytes:
        ids = self._pieces.get(piece)
        if ids is None:
            spelled = piece if piece.isascii() else "".join(self._characters[b] for b in piece.encode())
            ids = self._pieces[piece] = _packed([t.id for t in self._tokenizer.model.tokenize(spelled)])
        return ids

    def encode(self, text: str | None) -> bytes:
        return b"".join(map(self.__getitem__, (text or "").encode().split()))


def _packed(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


_encoders: dict[str, WordIds] = {}


def encoder(path: str) -> WordIds:
    """One for each tokenizer file and Python worker, so later tasks find known words."""
    if path not in _encoders:
        _encoders[path] = WordIds(path)
    return _encoders[path]


#: (length, document's number, start in the document)
Piece = tuple[int, int, int]


def fill_windows(pieces: list[Piece], contexts: tuple[int, ...], last: bool) -> tuple[list[list[Piece]], list[Piece]]:
    """(full windows, pieces left over), cutting pieces where a window would have a gap.

    With ``last``, nothing is left over: the rest goes to windows of smaller powers of two.
    """
    pieces = sorted(pieces)
    total = sum(p[0] for p in pieces)
    windows = []
    smaller = []
    if last:
        smaller = [contexts[-1] >> k for k in range(1, contexts[-1].bit_length())]
    for size, shorter in zip([*contexts, *smaller], [*contexts[1:], *smaller, 0], strict=False):
        # The longest pieces open windows of their tier while there is enough to fill them.
        while total >= size and (pieces[-1][0] > shorter or size in smaller or size == contexts[-1]):
            window, gap = [], size
            while gap:
                at = bisect_right(pieces, (gap, 1 << 62, 0)) - 1
                if at < 0:
                    at = 0  # none fits: cut the shortest
                length, doc, start = pieces.pop(at)
                if length > gap:
                    insort(pieces, (length - gap, doc, start + gap))
                    length = gap
                window.append((length, doc, start))
                gap -= length
            windows.append(window)
            total -= size
    return windows, pieces


def step_groups(windows: list[list[Piece]], size: int = STEP_WINDOWS) -> list[int]:
    """A group for each window, of ``size`` windows or fewer and about equal attention work."""
    work = np.array([sum(p[0] ** 2 for p in w) for w in windows])
    groups = -(-len(windows) // size)
    place = np.arange(len(windows))
    lap, at = place // groups, place % groups
    result = np.zeros(len(windows), int)
    result[np.argsort(-work, kind="stable")] = np.where(lap % 2, groups - 1 - at, at)
    return result.tolist()


def pack(
    df: DataFrame,
    key: str,
    text: str,
    tokenizer: str,
    contexts: tuple[int, ...] = CONTEXTS,
    end_id: int = END_ID,
) -> DataFrame:
    """The pieces of all documents and their places in training sequences.

    One row for each piece: ``key``, ``start`` (the document's tokens before it), ``ids``
    (little-endian unsigned 32 bits), ``doc_tokens``, ``sequence_id``, ``offset`` in the
    sequence, ``context`` (the sequence's length) and ``step_group``. A null or empty text is
    its end token alone. ``contexts`` are powers of two from the longest to the shortest;
    ``tokenizer`` is a file every executor can read.
    """
    names = ["start", "ids", "doc_tokens", "sequence_id", "offset", "context", "step_group"]
    kinds = [LongType(), BinaryType(), LongType(), LongType(), LongType(), IntegerType(), LongType()]
    schema = StructType(
        [StructField("_key", df.schema[key].dataType), *map(StructField, names, kinds)]
    )
    end = _packed([end_id])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(tokenizer)
        first = TaskContext.get().partitionId() << 32
        sequences, groups = first, first
        docs: list[tuple[object, bytes]] = []  # key and ids
        pool: list[Piece] = []
        waiting = 0

        def placed(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal sequences, groups, docs, pool, waiting
            windows = []
            rest = []
            for length, doc, start in pool:
                whole = length - length % contexts[0]
                windows += [[(contexts[0], doc, start + k)] for k in range(0, whole, contexts[0])]
                if length > whole:
                    rest.append((length - whole, doc, start + whole))
            filled, rest = fill_windows(rest, contexts, last)
            windows += filled
            rows = []
            for size in sorted({sum(p[0] for p in w) for w in windows}, reverse=True):
                tier = [w for w in windows if sum(p[0] for p in w) == size]
                dealt = step_groups(tier)
                for window, group in zip(tier, dealt, strict=True):
                    offset = 0
                    for length, doc, start in window:
                        name, ids = docs[doc]
                        piece = ids[4 * start : 4 * (start + length)]
                        rows.append((name, start, piece, len(ids) // 4, sequences, offset, size, groups + group))
                        offset += length
                    sequences += 1
                groups += max(dealt) + 1
            for begin in range(0, len(rows), 5000):
                columns = zip(*rows[begin : begin + 5000], strict=True)
                arrays = [pa.array(c, t) for c, t in zip(columns, arrow, strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, names=["_key", *names])
            kept = {doc: i for i, doc in enumerate(dict.fromkeys(doc for _, doc, _ in rest))}
            docs = [docs[doc] for doc in kept]
            pool = [(length, kept[doc], start) for length, doc, start in rest]
            waiting = sum(p[0] for p in pool)

        arrow = None
        for batch in batches:
            arrow = [batch.schema.field(0).type, *map(pa.type_for_alias, ("int64", "binary", "int64", "int64", "int64", "int32", "int64"))]
            for name, value in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = words.encode(value.as_py()) + end
                pool.append((len(ids) // 4, len(docs), 0))
                docs.append((name, ids))
                waiting += len(ids) // 4
                if waiting >= POOL_TOKENS:
                    yield from placed(False)
        if pool:
            yield from placed(True)

    packed = df.select(F.col(key).alias("_key"), F.col(text).alias("_text")).mapInArrow(run, schema)
    return packed.withColumnRenamed("_key", key)
