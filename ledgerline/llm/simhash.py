"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has one bit for each bit of a 64-bit hash: set if more than half of the text's
word shingles have it set. Texts whose fingerprints differ in a few bits are linked.

Finding the links takes no comparison of all pairs. Fingerprints are cut into blocks; two that
differ in at most k bits agree on all but k blocks, so they meet under the key made of the
blocks they share. Within such a group, a table of distances to fixed reference
fingerprints comes first: the distance of two fingerprints is at least the difference of
their distances to any third one, so a pair that differs by more than k in any column of the
table is discarded; only survivors are compared bit by bit. Groups too large for a task are
dealt out as pairs of parts, so every pair still meets. A group reports a spanning set of its
links, never all of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ledgerline.llm.grams import map_texts
from ledgerline.operators.graph import component_labels
from ledgerline.operators.staging import stage

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
#: Reference fingerprints of the distance table.
PIVOTS = np.array([xxhash.xxh64_intdigest(str(i), SEED) for i in range(16)], np.uint64)
#: Larger groups are compared in pairs of parts of about this size.
GROUP_ROWS = 2000
_LANES = np.uint64(0x0101010101010101)


def fingerprints(column: pa.Array, shingle: int = SHINGLE_WORDS) -> np.ndarray:
    """SimHash of each text over its word shingles, repeats included.

    Words are runs of anything but ASCII white space, with A-Z in lower case. A text with
    fewer words than a shingle counts as one shingle; without words, or null, it gives 0.
    """
    hashes: list[int] = []
    counts = np.zeros(len(column), np.int64)
    digest = xxhash.xxh64_intdigest
    for i, text in enumerate(column.to_pylist()):
        words = text.encode().lower().split() if text else []
        if not words:
            continue
        joined = b" ".join(words)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
        begins = np.concatenate(([0], ends[:-1] + 1))
        last = ends[min(shingle, len(words)) - 1 :]
        hashes += [digest(joined[a:b], SEED) for a, b in zip(begins.tolist(), last.tolist(), strict=False)]
        counts[i] = len(last)
    result = np.zeros(len(column), np.uint64)
    filled = np.flatnonzero(counts)
    if not len(filled):
        return result
    h = np.array(hashes, np.uint64)
    # Eight bits at a time are summed in the eight bytes of a word, 255 rows at most at once.
    pieces = (counts[filled] + 254) // 255
    first_piece = np.cumsum(pieces) - pieces
    first_row = np.cumsum(counts[filled]) - counts[filled]
    within = np.arange(pieces.sum()) - np.repeat(first_piece, pieces)
    cuts = np.repeat(first_row, pieces) + 255 * within
    for bit in range(8):
        sums = np.add.reduceat((h >> np.uint64(bit)) & _LANES, cuts)
        per_text = np.add.reduceat(sums.view(np.uint8).reshape(-1, 8).astype(np.int64), first_piece, axis=0)
        most = (2 * per_text > counts[filled][:, None]).astype(np.uint8)
        result[filled] |= most.view(np.uint64)[:, 0] << np.uint64(bit)
    return result


def with_fingerprint(df: DataFrame, text: str, keep: list[str], shingle: int = SHINGLE_WORDS) -> DataFrame:
    """The ``keep`` columns and ``fingerprint``, a long with the 64 bits."""
    added = StructType([StructField("fingerprint", LongType())])
    return map_texts(df, text, keep, added, lambda texts: [fingerprints(texts, shingle).view(np.int64)])


def links(group: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Places (a, b) that span all links between fingerprints of the same group.

    ``group`` is sorted. Rows are compared with the one 1, 2, ... places further on.
    """
    n = len(group)
    root = np.arange(n)
    table = [np.bitwise_count(prints ^ p).astype(np.int8) for p in PIVOTS]
    left, step = np.arange(n), 1
    while True:
        left = left[left + step < n]
        left = left[group[left] == group[left + step]]
        if not len(left):
            break
        a = left
        for distance in table:
            a = a[np.abs(distance[a] - distance[a + step]) <= max_bits]
        a = a[np.bitwise_count(prints[a] ^ prints[a + step]) <= max_bits]
        b = a + step
        while len(a := a[(apart := root[a] != root[b])]):
            b = b[apart]
            np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
            while np.any(root[root] != root):
                root = root[root]
        step += 1
    linked = np.flatnonzero(root != np.arange(n))
    return root[linked], linked


def _link_groups(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links within each group of rows (group, fingerprint, node) sorted by group."""
    held = [np.zeros(0, np.int64)] * 3

    def found(rows: list[np.ndarray]) -> pa.RecordBatch:
        a, b = links(rows[0], rows[1].view(np.uint64), max_bits)
        return pa.RecordBatch.from_arrays([pa.array(rows[2][a]), pa.array(rows[2][b])], names=["src", "dst"])

    for batch in batches:
        held = [np.concatenate((x, c.to_numpy())) for x, c in zip(held, batch.columns, strict=True)]
        # The last group may go on in the next batch.
        cut = np.searchsorted(held[0], held[0][-1]) if len(held[0]) else 0
        yield found([x[:cut] for x in held])
        held = [x[cut:] for x in held]
    yield found(held)


def block_masks(count: int, max_bits: int) -> list[int]:
    """Masks of which two fingerprints within ``max_bits`` agree on at least one.

    The 64 bits are cut into so many blocks that the masks tell ``count`` fingerprints apart.
    """
    blocks = max_bits + 1
    while blocks < 16 and 64 * (blocks - max_bits) / blocks < np.log2(max(count, 2)) + 2:
        blocks += 1
    edges = [64 * i // blocks for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:], strict=False)]
    return [sum(chosen) for chosen in combinations(parts, blocks - max_bits)]


def components(prints: DataFrame, key: str, max_bits: int = MAX_BITS) -> DataFrame:
    """(fingerprint, component): the smallest ``key`` reachable over links.

    ``prints`` has ``key`` (a long) and ``fingerprint``. Equal fingerprints are one node, so
    copies cost nothing.
    """
    nodes = stage(prints.groupBy("fingerprint").agg(F.min(key).alias("node")), "fingerprints")
    masks = block_masks(nodes.count(), max_bits)
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = [F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m))) for i, m in enumerate(signed)]
    keyed = nodes.select("fingerprint", "node", F.explode(F.array(*keys)).alias("key"))
    sizes = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / F.lit(GROUP_ROWS)).cast("int")
    part = F.pmod(F.xxhash64("fingerprint"), parts).cast("int")
    pairs = F.transform(
        F.sequence(F.lit(0), parts - 1),
        lambda other: F.xxhash64("key", F.least(other, part), F.greatest(other, part)),
    )
    grouped = (
        keyed.join(sizes, "key")
        .select(F.explode(pairs).alias("group"), "fingerprint", "node")
        .repartition("group")
        .sortWithinPartitions("group", "fingerprint")
    )
    edges = grouped.mapInArrow(lambda b: _link_groups(b, max_bits), "src long, dst long")
    labels = component_labels(edges)
    return nodes.join(labels, "node", "left").select(
        "fingerprint", F.coalesce("label", "node").alias("component")
    )


def near_duplicates(
    df: DataFrame, key: str, text: str, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """(``key``, fingerprint, component_id) of every row.

    ``component_id`` is the smallest key in the row's group of near duplicates, its own if
    it has none. Texts without words share fingerprint 0 and so form a group.
    """
    prints = stage(with_fingerprint(df, text, [key], shingle), "fingerprints")
    found = components(prints, key, max_bits)
    return prints.join(found, "fingerprint").select(
        key, "fingerprint", F.col("component").alias("component_id")
    )


def drop_near_duplicates(df: DataFrame, key: str, text: str) -> DataFrame:
    """One row of each group of near duplicates: with the smallest key, and of equal keys any one.

    Rows are told apart by key and text, so texts that share a key don't go or stay together.
    """
    row = F.struct(F.col(key), F.xxhash64(text).alias("_text"))  # its nulls equal each other
    prints = stage(with_fingerprint(df.select(key, text, row.alias("_row")), text, [key, "_row"]), "fingerprints")
    groups = prints.join(components(prints, key), "fingerprint")
    first = groups.groupBy("component").agg(F.min("_row").alias("_row")).select("_row")
    kept = df.withColumn("_row", row).join(first, "_row", "left_semi")
    if not prints.groupBy("_row").count().where("count > 1").isEmpty():
        kept = kept.dropDuplicates(["_row"])
    return kept.select(*df.columns)
