"""Approximate nearest neighbours by cosine, over a pruned directed graph for each shard.

Rows are dealt to shards of bounded size by a hash of their key. A shard's graph grows in batches:
a greedy search over what is there proposes neighbours for each new vector, and relaxed pruning
keeps a proposal only if no closer neighbour already leads towards it, so edges point in many
directions. Queries meet every shard, where a beam search follows the edges; what it finds is
scored again exactly, and each query's best over all shards are kept.

Equal vectors are one node, so any number of copies costs a search nothing. Searches of a batch go
forward together, which leaves numpy a few large steps instead of many small ones.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators.staging import stage

#: Bytes of vectors in a shard, and of queries that search it at once.
SHARD_BYTES = 8 << 20
#: Smaller shards aren't made just to keep more cores busy.
SHARD_ROWS = 2_000
DEGREE = 32
#: Squared factor by which a neighbour must be closer to a proposal to rule it out.
RELAXED = 1.2**2
BUILD_BEAM = 64
SEARCH_BEAM = 256
#: Nodes where every search begins.
ENTRIES = 32
BATCH = 512


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length one in double precision; scaling by powers of two first is exact."""
    wide = vectors.astype(np.float64)
    wide = np.ldexp(wide, -np.frexp(np.abs(wide).max(1, initial=0))[1][:, None])
    return wide / np.sqrt(np.einsum("ij,ij->i", wide, wide))[:, None]


def beam_search(points: np.ndarray, edges: np.ndarray, entries: np.ndarray, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(nodes, distances) of the ``width`` nearest found for each query, -1 and inf where fewer.

    In every step each query looks at the neighbours of its four nearest nodes not yet looked at.
    """
    count = len(queries)
    seen = np.zeros((count, len(points)), bool)
    seen[:, entries] = True
    nodes = np.full((count, max(width, len(entries))), -1, np.int64)
    far = np.full(nodes.shape, np.inf, np.float32)
    nodes[:, : len(entries)] = entries
    far[:, : len(entries)] = 1 - queries @ points[entries].T
    first = np.argsort(far, 1, kind="stable")[:, :width]
    nodes, far = np.take_along_axis(nodes, first, 1), np.take_along_axis(far, first, 1)
    done = nodes < 0
    live = np.arange(count)
    while len(live := live[~done[live].all(1)]):
        pick = np.argsort(done[live], 1, kind="stable")[:, :4]
        fresh = ~np.take_along_axis(done[live], pick, 1)
        found = np.where(fresh[:, :, None], edges[np.take_along_axis(nodes[live], pick, 1)], -1)
        done[live[:, None], pick] = True
        found = np.sort(found.reshape(len(live), -1), 1)
        new = found >= 0
        new[:, 1:] &= found[:, 1:] != found[:, :-1]
        new &= ~seen[live[:, None], found]
        row, column = np.nonzero(new)
        near = found[row, column]
        seen[live[row], near] = True
        apart = np.full(found.shape, np.inf, np.float32)
        apart[row, column] = 1 - np.einsum("ij,ij->i", points[near], queries[live[row]])
        both = np.concatenate((far[live], apart), 1)
        best = np.argpartition(both, width - 1, 1)[:, :width]
        best = np.take_along_axis(best, np.argsort(np.take_along_axis(both, best, 1), 1, kind="stable"), 1)
        far[live] = np.take_along_axis(both, best, 1)
        nodes[live] = np.take_along_axis(np.concatenate((nodes[live], np.where(new, found, -1)), 1), best, 1)
        done[live] = np.take_along_axis(np.concatenate((done[live], ~new), 1), best, 1)
    return nodes, far


def prune(points: np.ndarray, proposals: np.ndarray, far: np.ndarray) -> np.ndarray:
    """At most ``DEGREE`` of each row's proposals (-1: none), given how far they are from the row.

    The nearest stays and rules out those that it is much closer to than the row is; and so on.
    """
    order = np.argsort(far, 1, kind="stable")
    proposals, far = np.take_along_axis(proposals, order, 1), np.take_along_axis(far, order, 1)
    there = points[proposals]
    apart = 1 - there @ there.transpose(0, 2, 1)
    left = np.isfinite(far)
    kept = np.full((len(proposals), DEGREE), -1, np.int64)
    rows = np.arange(len(proposals))
    for place in range(DEGREE):
        rows = rows[left[rows].any(1)]
        if not len(rows):
            break
        nearest = left[rows].argmax(1)
        kept[rows, place] = proposals[rows, nearest]
        left[rows] &= RELAXED * apart[rows, nearest] > far[rows]
        left[rows, nearest] = False
    return kept


def build(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(edges, entries) of a graph over vectors of length one; missing edges are -1."""
    count = len(points)
    order = np.random.default_rng(1).permutation(count)
    entries = order[:ENTRIES]
    edges = np.full((count, DEGREE), -1, np.int64)
    begin = 0
    while begin < count:
        size = min(max(begin, ENTRIES), BATCH)
        batch = order[begin : begin + size]
        # Nodes of the same batch don't find each other by a search, so each also meets some of them.
        nodes, far = beam_search(points, edges, entries, points[batch], BUILD_BEAM)
        others = np.tile(batch[: 2 * ENTRIES], (len(batch), 1))
        others = np.where((others[:, :, None] == nodes[:, None, :]).any(2), -1, others)
        nodes = np.concatenate((nodes, others), 1)
        far = np.concatenate((far, 1 - points[batch] @ points[batch[: 2 * ENTRIES]].T), 1)
        far = np.where((nodes < 0) | (nodes == batch[:, None]), np.inf, far)
        edges[batch] = prune(points, nodes, far)
        _link_back(points, edges, batch)
        begin += size
    return edges, entries


def _link_back(points: np.ndarray, edges: np.ndarray, batch: np.ndarray) -> None:
    """Edges from the batch's neighbours back to it; a node with too many is pruned again."""
    row, place = np.nonzero(edges[batch] >= 0)
    source, target = batch[row], edges[batch[row], place]
    order = np.lexsort((1 - np.einsum("ij,ij->i", points[source], points[target]), target))
    source, target = source[order], target[order]
    touched, first = np.unique(target, return_index=True)
    rank = np.arange(len(target)) - np.repeat(first, np.diff(np.append(first, len(target))))
    near = rank < 2 * DEGREE  # those further away would be pruned
    arrived = np.full((len(touched), min(int(rank.max(initial=0)) + 1, 2 * DEGREE)), -1, np.int64)
    arrived[np.searchsorted(touched, target[near]), rank[near]] = source[near]
    arrived = np.where((arrived[:, :, None] == edges[touched][:, None, :]).any(2), -1, arrived)
    both = np.concatenate((edges[touched], arrived), 1)
    full = (both >= 0).sum(1) > DEGREE
    edges[touched[~full]] = np.sort(both[~full], 1)[:, ::-1][:, :DEGREE]
    for part in np.array_split(np.flatnonzero(full), full.sum() // BATCH + 1):
        far = 1 - np.einsum("ijk,ik->ij", points[both[part]], points[touched[part]])
        edges[touched[part]] = prune(points, both[part], np.where(both[part] < 0, np.inf, far))


@dataclass
class Shard:
    """Distinct vectors with their graph; node i's rows are ``begins[i]`` to ``begins[i + 1]``.

    ``rank`` orders the rows by key.
    """

    vectors: np.ndarray
    begins: np.ndarray
    rank: np.ndarray
    edges: np.ndarray
    entries: np.ndarray

    @staticmethod
    def of(vectors: np.ndarray) -> Shard:
        """From vectors in order of their keys."""
        vectors = np.ascontiguousarray(vectors + vectors.dtype.type(0))  # no negative zeros
        whole = vectors.view(np.dtype((np.void, vectors.strides[0]))).ravel()
        _, first, node = np.unique(whole, return_index=True, return_inverse=True)
        rank = np.argsort(node, kind="stable")
        begins = np.concatenate(([0], np.cumsum(np.bincount(node))))
        return Shard(vectors[first], begins, rank, *build(unit(vectors[first]).astype(np.float32)))

    def search(self, queries: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query, row, cosine) of the ``k`` nearest rows found for each query but row ``own``."""
        exact, wanted = unit(self.vectors), unit(queries)
        points = exact.astype(np.float32)
        found = []
        for a in range(0, len(queries), size := max(1, min(BATCH, (64 << 20) // len(points)))):
            part = wanted[a : a + size]
            nodes, _ = beam_search(points, self.edges, self.entries, part.astype(np.float32), max(SEARCH_BEAM, 2 * k))
            query, place = np.nonzero(nodes >= 0)
            node = nodes[query, place]
            score = np.einsum("ij,ij->i", exact[node], part[query])
            # Equal vectors tie, so only the first k + 1 rows of each can be among the best.
            copies = np.minimum(np.diff(self.begins)[node], k + 1)
            nth = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
            row = np.repeat(self.begins[node], copies) + nth
            query, score = np.repeat(query, copies) + a, np.repeat(score, copies)
            other = row != own[query]
            query, row, score = query[other], row[other], score[other]
            order = np.lexsort((self.rank[row], -score, query))
            query, row, score = query[order], row[order], score[order]
            best = np.arange(len(query)) - np.searchsorted(query, query) < k
            found.append((query[best], row[best], score[best]))
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def usable(vector: str) -> Column:
    """True for vectors that have a direction: no null, infinite or undefined part, not all zero."""
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, number) & F.exists(vector, lambda x: x != 0), F.lit(False))


def _numbers(df: DataFrame, vector: str) -> np.dtype:
    """How numpy holds the parts of a vector column of floats or doubles."""
    return np.dtype({"float": np.float32, "double": np.float64}[df.schema[vector].dataType.elementType.simpleString()])


def _matrix(column: pa.ChunkedArray, size: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def build_index(df: DataFrame, key: str, vector: str) -> DataFrame:
    """The graph of every shard, written once: a row with the shard's keys and arrays.

    Vectors without a direction are left out, as are null keys. Of rows that repeat a key the one
    with the greatest vector counts. Vectors of different lengths never meet.
    """
    rows = df.select(F.col(f"`{key}`").alias("key"), F.col(f"`{vector}`").alias("vector"))
    rows = rows.where(F.col("key").isNotNull() & usable("vector")).withColumn("size", F.size("vector"))
    number = _numbers(df, vector)
    count, longest = rows.agg(F.count("key"), F.max("size")).first()
    most = max(SHARD_BYTES // (number.itemsize * (longest or 1)), 1)
    cores = df.sparkSession.sparkContext.defaultParallelism
    shards = max(-(-count // most), min(cores, -(-count // SHARD_ROWS)), 1)
    key_type = df.schema[key].dataType

    def index(group: pa.Table) -> pa.Table:
        size = group["size"][0].as_py()
        keys = group["key"].to_pylist()
        vectors = _matrix(group["vector"], size)
        last: dict = {}
        for i, name in enumerate(keys):
            if name not in last or tuple(vectors[i]) > tuple(vectors[last[name]]):
                last[name] = i
        names = sorted(last)
        shard = Shard.of(vectors[[last[name] for name in names]])
        arrays = [shard.vectors, shard.begins, shard.rank, shard.edges.astype(np.int32), shard.entries]
        held = pa.array([[names[i] for i in shard.rank]], pa.list_(group.schema.field("key").type))
        parts = [group["size"][:1], group["shard"][:1], held, *(pa.array([x.tobytes()], pa.large_binary()).cast(pa.binary()) for x in arrays)]
        return pa.table(parts, names=schema.names)

    schema = T.StructType().add("size", "integer").add("shard", "integer").add("keys", T.ArrayType(key_type))
    for name in ("vectors", "begins", "rank", "edges", "entries"):
        schema = schema.add(name, "binary")
    dealt = rows.withColumn("shard", F.pmod(F.xxhash64("key"), F.lit(shards)).cast("int"))
    return stage(dealt.groupBy("size", "shard").applyInArrow(index, schema), "vector-index")


def nearest(index: DataFrame, queries: DataFrame, key: str, vector: str, k: int) -> DataFrame:
    """(query_id, rank, ``key``, score): the ``k`` nearest rows found for each query, by cosine.

    Rank 1 is the nearest; of equal scores the smaller key comes first. A row with the query's own
    key is never a neighbour. Queries without a direction get no rows, and a query gets fewer
    than ``k`` if there are fewer rows. Queries need the element type of the indexed vectors.
    """
    asked = queries.select(F.col(f"`{key}`").alias("query_id"), F.col(f"`{vector}`").alias("query"))
    asked = asked.where(usable("query")).withColumn("size", F.size("query"))
    number = _numbers(queries, vector)
    count, longest = asked.agg(F.count("size"), F.max("size")).first()
    parts = max(-(-count * number.itemsize * (longest or 1) // SHARD_BYTES), 1)
    asked = asked.withColumn("part", F.pmod(F.xxhash64("query_id"), F.lit(parts)).cast("int"))
    # Every block of queries goes to every shard.
    last = index.agg(F.coalesce(F.max("shard"), F.lit(0))).first()[0]
    shards = asked.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(last))))
    blocks = index.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    on = ["size", "shard", "part"]
    key_type = queries.schema[key].dataType
    schema = T.StructType().add("query_id", key_type).add(key, key_type).add("score", "double")

    def search(held: pa.Table, wanted: pa.Table) -> pa.Table:
        kinds = [wanted.schema.field("query_id").type] * 2 + [pa.float64()]
        if not len(held) or not len(wanted):  # no vectors of that length, or no queries
            return pa.table([pa.array([], t) for t in kinds], names=schema.names)
        row = {name: held[name][0] for name in held.column_names}
        size = row["size"].as_py()
        read = lambda name, kind: np.frombuffer(row[name].as_buffer(), kind)
        edges = read("edges", np.int32).reshape(-1, DEGREE)
        shard = Shard(read("vectors", number).reshape(-1, size), read("begins", np.int64), read("rank", np.int64), edges, read("entries", np.int64))
        keys = row["keys"].values
        own = pa.compute.index_in(wanted["query_id"].combine_chunks(), keys).fill_null(-1).to_numpy()
        query, found, score = shard.search(_matrix(wanted["query"], size), own, k)
        return pa.table([wanted["query_id"].take(query), keys.take(pa.array(found)), score], names=schema.names)

    found = blocks.groupBy(*on).cogroup(shards.groupBy(*on)).applyInArrow(search, schema)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), key)
    return found.select("query_id", F.row_number().over(best).alias("rank"), key, "score").where(F.col("rank") <= k)
