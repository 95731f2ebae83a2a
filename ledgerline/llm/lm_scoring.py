"""Scoring documents by how much more a target corpus predicts them than the whole corpus.

Two bigram models, one of a target corpus and one of the background, share a vocabulary and
their smoothing. A document's score is the mean difference of the two losses over its words:
negative scores read like the target.

Every word and every pair of neighbouring words counts, however rare. No task and no driver
holds a whole model: documents are packed into blocks of bounded size, each block sends the
counts of its distinct words and pairs to ranges of their hashes, where they are added up, and
gets back the totals of just those. A frequent pair is one entry a block, so none is hot.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from ledgerline.llm.grams import NOT_LETTERS_OR_DIGITS, Texts, mix, slices, spans
from ledgerline.operators.staging import stage

#: How many words the unigram estimate weighs in each context.
PRIOR = 20.0
#: Bytes of text in a block, which one task holds.
BLOCK_BYTES = 12 << 20
#: Words of text for each range of hashes, whose counts one task adds up.
RANGE_WORDS = 1 << 20
_ONE = np.uint64(1)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def pack(values: np.ndarray) -> bytes:
    """Compressed, with the first bytes of all values first, as they are much alike."""
    planes = values.reshape(-1, 1).view(np.uint8).T
    return pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpack(packed: bytes, n: int, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(packed, n * size, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(size, n).T).view(kind).ravel()


@dataclass
class Block:
    """Texts as places in the sorted hashes of their distinct words; word hashes are odd."""

    hashes: np.ndarray
    ids: np.ndarray
    lengths: np.ndarray

    @staticmethod
    def of(words: np.ndarray, lengths: np.ndarray) -> Block:
        hashes, ids = np.unique(words | _ONE, return_inverse=True)
        return Block(hashes, ids, lengths)

    def row(self) -> list:
        return [
            len(self.hashes),
            len(self.ids),
            pack(np.diff(self.hashes, prepend=np.uint64(0))),
            pack(self.ids.astype(np.uint32)),
            self.lengths.tolist(),
        ]

    @staticmethod
    def restore(row: dict) -> Block:
        hashes = np.cumsum(unpack(row["hashes"], row["n_hashes"], np.uint64), dtype=np.uint64)
        ids = unpack(row["ids"], row["n_ids"], np.uint32).astype(np.int64)
        return Block(hashes, ids, np.array(row["lengths"], np.int64))

    def begins(self) -> np.ndarray:
        """Where the texts that have words begin."""
        return (np.cumsum(self.lengths) - self.lengths)[self.lengths > 0]

    def entries(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(sorted hashes of distinct words and pairs, each word's place, each pair's place).

        There is one pair for every word of the texts, with the word before it or, at the
        beginning of a text, with none. Pair hashes are even.
        """
        words = self.hashes[self.ids]
        before = np.roll(words, 1)
        before[self.begins()] = 0
        pairs = mix(before * _FACTOR + words) & ~_ONE
        found, place = np.unique(np.concatenate((self.hashes, pairs)), return_inverse=True)
        return found, place[: len(self.hashes)], place[len(self.hashes) :]

    def counts(self, target: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(hashes, their counts in four rows: all, target, and of those the ends of texts).

        ``target`` has the places of the texts that belong to the target corpus.
        """
        found, word, pair = self.entries()
        chosen = np.repeat(np.isin(np.arange(len(self.lengths)), target), self.lengths)
        ends = np.cumsum(self.lengths)[self.lengths > 0] - 1
        places = word[self.ids]
        count = lambda *x: np.bincount(np.concatenate(x), minlength=len(found))
        last = [places[ends], places[ends[chosen[ends]]]]
        return found, np.array([count(places, pair), count(places[chosen], pair[chosen]), *map(count, last)])

    def losses(self, counts: np.ndarray, totals: Totals, target: np.ndarray) -> list[np.ndarray]:
        """(words, mean target loss, mean background loss, their difference) of each text.

        Models don't know the text that they score: its own counts are taken out of them.
        """
        _, word, pair = self.entries()
        row = np.repeat(np.arange(len(self.lengths)), self.lengths)
        own_word, own_pair = within_text(row, self.ids), within_text(row, pair)
        last = np.repeat(self.ids[np.cumsum(self.lengths) - 1], self.lengths) if len(row) else self.ids
        own_context = np.roll(own_word - (self.ids == last), 1)
        own_context[self.begins()] = 1
        chosen = np.isin(np.arange(len(self.lengths)), target)
        means = []
        for k, ((words, texts), known) in enumerate([(totals.background, np.ones_like(chosen)), (totals.target, chosen)]):
            known = known[row]
            left = words - known * self.lengths[row]
            share = (counts[k][word][self.ids] - known * own_word + 1.0) / (left + totals.vocabulary)
            context = np.roll((counts[k] - counts[k + 2])[word][self.ids], 1)
            context[self.begins()] = texts
            loss = -np.log((counts[k][pair] - known * own_pair + PRIOR * share) / (context - known * own_context + PRIOR))
            means.append(np.bincount(row, loss, len(self.lengths)) / np.maximum(self.lengths, 1))
        background, target_loss = means
        return [self.lengths, target_loss, background, target_loss - background]


def within_text(row: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """How often each id occurs in its own row."""
    _, place, count = np.unique((row << 32) | ids, return_inverse=True, return_counts=True)
    return count[place]


@dataclass
class Totals:
    """Distinct words, and (words, texts that have words) of each corpus."""

    vocabulary: int
    background: tuple[int, int]
    target: tuple[int, int]


def pack_blocks(docs: DataFrame, key: str, text: str) -> DataFrame:
    """All documents in blocks, written once for all that follows."""
    most = BLOCK_BYTES
    schema = StructType([StructField("keys", ArrayType(docs.schema[key].dataType))])
    for name, kind in [("block", "long"), ("n_hashes", "long"), ("n_ids", "long"), ("hashes", "binary"), ("ids", "binary")]:
        schema = schema.add(name, kind)
    schema = schema.add("lengths", ArrayType(LongType()))
    kinds = [to_arrow_type(f.dataType) for f in schema]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, size, held = TaskContext.get().partitionId() << 32, 0, []

        def block() -> pa.RecordBatch:
            keys, *parts = zip(*held, strict=True)
            row = [pa.concat_arrays(keys).to_pylist(), number, *Block.of(*map(np.concatenate, parts)).row()]
            return pa.RecordBatch.from_arrays([pa.array([x], k) for x, k in zip(row, kinds, strict=True)], names=schema.names)

        for batch in batches:
            for a, b in slices(batch.column(1)):
                part = batch.slice(a, b - a)
                texts = Texts.of(part.column(1))
                words = spans(texts.lower_ascii(), NOT_LETTERS_OR_DIGITS)
                lengths = np.bincount(words.row, minlength=len(part))
                held.append((part.column(0), words.hash, lengths))
                size += len(texts.data)
                if size >= most:
                    yield block()
                    number, size, held = number + 1, 0, []
        if held:
            yield block()

    return stage(docs.select(key, text).mapInArrow(run, schema), "text-blocks")


def add_up(blocks: DataFrame, chosen: DataFrame, words: int) -> DataFrame:
    """(block, part, n, counts, new_words): the corpus totals of what each block holds, by
    ranges of hashes. ``new_words`` sum up to the number of distinct words.

    ``chosen`` has the (block, place) of the target's texts.
    """
    bits = max(int(np.ceil(np.log2(max(words, 1) / RANGE_WORDS))), 1)

    names = ["block", "part", "n", "hashes", "counts"]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.binary()]

    def send(block: pa.Table, target: pa.Table) -> pa.Table:
        row = block.to_pylist()[0]
        found, counts = Block.restore(row).counts(target["place"].to_numpy())
        cuts = np.searchsorted(found, np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits))
        rows = [
            (row["block"], part, b - a, pack(np.diff(found[a:b], prepend=np.uint64(0))), pack(counts[:, a:b].ravel()))
            for part, (a, b) in enumerate(zip(cuts, [*cuts[1:], len(found)], strict=True))
            if a < b
        ]
        return pa.table([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names=names)

    def add(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        hashes = [np.cumsum(unpack(r["hashes"], r["n"], np.uint64), dtype=np.uint64) for r in rows]
        counts = [unpack(r["counts"], 4 * r["n"], np.int64).reshape(4, -1) for r in rows]
        found, place = np.unique(np.concatenate(hashes), return_inverse=True)
        total = np.zeros((4, len(found)), np.int64)
        cuts = np.cumsum([0, *(r["n"] for r in rows)])
        places = [place[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]
        for at, n in zip(places, counts, strict=True):
            total[:, at] += n  # the hashes of one block are distinct
        new = [int(np.count_nonzero(found & _ONE)), *[0] * (len(rows) - 1)]
        back = [pack(total[:, at].ravel()) for at in places]
        columns = [*(table[c] for c in ("block", "part", "n")), pa.array(back), pa.array(new)]
        return pa.table(columns, names=["block", "part", "n", "counts", "new_words"])

    packed = blocks.drop("keys").groupBy("block").cogroup(chosen.select("block", "place").groupBy("block"))
    sent = packed.applyInArrow(send, "block long, part long, n long, hashes binary, counts binary")
    return stage(
        sent.groupBy("part").applyInArrow(add, "block long, part long, n long, counts binary, new_words long"), "totals"
    )


def score_documents(docs: DataFrame, key: str, text: str, target: DataFrame) -> DataFrame:
    """(``key``, n_tokens, target_loss, background_loss, score) of every document.

    ``target`` has the keys of the documents that make up the target corpus; the background
    is all of them. Losses are means per word and ``score`` is their difference. No text is scored
    by what it adds to a model itself, so texts in and outside the target compare fairly. A text
    without words, or null, has zeros; without any target document the target model knows
    nothing and finds every word equally likely.
    """
    blocks = pack_blocks(docs, key, text)
    texts = blocks.select("block", F.posexplode(F.arrays_zip("keys", "lengths")).alias("place", "x"))
    texts = texts.select("block", "place", F.col("x.keys").alias(key), F.col("x.lengths").alias("words"))
    chosen = stage(texts.where("words > 0").join(target.select(key), key, "left_semi").drop(key), "target-texts")
    size = lambda df: tuple(df.where("words > 0").agg(F.coalesce(F.sum("words"), F.lit(0)), F.count("words")).first())
    background = size(texts)
    counted = add_up(blocks, chosen, background[0])
    totals = Totals(counted.agg(F.sum("new_words")).first()[0] or 0, background, size(chosen))
    kinds = [LongType(), DoubleType(), DoubleType(), DoubleType()]
    names = ["n_tokens", "target_loss", "background_loss", "score"]
    schema = StructType([docs.schema[key], *map(StructField, names, kinds)])

    def score(block: pa.Table, parts: pa.Table) -> pa.Table:
        rows = sorted(parts.to_pylist(), key=lambda r: r["part"])
        places = np.array(rows.pop(0)["places"] if rows and rows[0]["part"] < 0 else [], np.int64)
        counts = [np.zeros((4, 0), np.int64), *(unpack(r["counts"], 4 * r["n"], np.int64).reshape(4, -1) for r in rows)]
        found = Block.restore(block.drop_columns("keys").to_pylist()[0]).losses(np.concatenate(counts, 1), totals, places)
        keys = block["keys"].combine_chunks().flatten()
        return pa.table([keys, *map(pa.array, found)], names=[key, *names])

    # A block's texts that belong to the target come as one more part.
    members = chosen.groupBy("block").agg(F.collect_list("place").alias("places")).withColumn("part", F.lit(-1).cast("long"))
    parts = counted.select("block", "part", "n", "counts").unionByName(members, allowMissingColumns=True)
    return blocks.groupBy("block").cogroup(parts.groupBy("block")).applyInArrow(score, schema)
