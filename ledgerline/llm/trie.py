"""The prefix trie of conversations: which openings they share, and what sharing them saves.

A node is a distinct sequence of first turns; it is named by a digest chained over its turns, so
texts are hashed once and never moved. Subtree totals come from time-forward processing: nodes
are sorted by Spark in reverse level order, deepest first, and each sends its totals to its parent
through a priority queue in the same order, so a parent finds all it needs when its turn comes.

The trie is cut into shards that tasks work on side by side. Openings that many conversations
share form the top of the trie, at most ``TOP_NODES`` nodes, counted on a sample that only decides
where to cut; below it each subtree is a shard. Shards send their roots' totals, added up for each
parent, to the top, which is worked off last in the same way.
"""

from __future__ import annotations

import hashlib
import heapq
import pickle
import tempfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from ledgerline.operators.staging import stage

#: Most nodes above the shards.
TOP_NODES = 10_000
#: Turns of the sample that the top is found on.
SAMPLE_TURNS = 1_000_000
#: Messages that a queue holds in memory.
QUEUE_ENTRIES = 200_000
#: Keys of conversations that end at a node, in one piece of text.
PIECE_KEYS = 10_000
ROOT = bytes(16)
WORD = r"[^\x20\x09-\x0D]+"


class SpillingQueue:
    """A priority queue that keeps ``most`` entries in memory and the others in sorted runs.

    Runs are files of the task that writes them, without a name, and go with it.
    """

    def __init__(self, most: int = QUEUE_ENTRIES) -> None:
        self.most = most
        self.heap: list = []
        self.runs: list = []  # (next entry, number, the rest)
        self.made = 0

    def push(self, entry: tuple) -> None:
        heapq.heappush(self.heap, entry)
        if len(self.heap) > self.most:
            self._spill()

    def _spill(self) -> None:
        file = tempfile.TemporaryFile()
        for entry in sorted(self.heap):
            pickle.dump(entry, file)
        file.seek(0)
        self.heap = []
        self.made += 1
        self._take(self.made, self._read(file))

    @staticmethod
    def _read(file) -> Iterator[tuple]:
        with file:
            while True:
                try:
                    yield pickle.load(file)
                except EOFError:
                    return

    def _take(self, number: int, rest: Iterator[tuple]) -> None:
        if (entry := next(rest, None)) is not None:
            heapq.heappush(self.runs, (entry, number, rest))

    def upto(self, order: tuple) -> Iterator[tuple]:
        """Takes out all entries whose first parts come before ``order`` or equal it."""
        size = len(order)
        while True:
            if self.runs and (not self.heap or self.runs[0][0] < self.heap[0]):
                if self.runs[0][0][:size] > order:
                    return
                entry, number, rest = heapq.heappop(self.runs)
                self._take(number, rest)
                yield entry
            elif self.heap and self.heap[0][:size] <= order:
                yield heapq.heappop(self.heap)
            else:
                return


def chained(turns: DataFrame, top: frozenset[bytes] = frozenset()) -> DataFrame:
    """A row for each turn of each conversation: its node, with the node's parent and depth.

    ``turns`` has _key, _order, digest and words. ``shard`` is the first node on the way down that
    is not in ``top``, null for nodes of the top. ``final`` marks a conversation's last turn.
    """
    order = ["_key", "_order", "digest", "words"]
    within = Window.partitionBy("_key").orderBy(*order[1:])
    placed = (
        turns.repartition("_key")
        .sortWithinPartitions(*order)
        .select("_key", "digest", "words", F.row_number().over(within).cast("long").alias("depth"), F.lead("_key").over(within).isNull().alias("final"))
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, shard = ROOT, None
        for batch in batches:
            nodes, parents, shards = [], [], []
            for digest, depth in zip(batch["digest"].to_pylist(), batch["depth"].to_pylist(), strict=True):
                if depth == 1:
                    node, shard = ROOT, None
                parents.append(node)
                node = hashlib.sha256(node + digest).digest()[:16]
                if shard is None and node not in top:
                    shard = node
                nodes.append(node)
                shards.append(shard)
            made = [pa.array(x, pa.binary()) for x in (nodes, parents, shards)]
            columns = [batch[c] for c in ("_key", "words", "depth", "final")]
            yield pa.RecordBatch.from_arrays([*columns, *made], names=["_key", "words", "depth", "final", "node", "parent", "shard"])

    kind = turns.schema["_key"].dataType.simpleString()
    return placed.mapInArrow(run, f"_key {kind}, words long, depth long, final boolean, node binary, parent binary, shard binary")


def shared_openings(turns: DataFrame, conversations: int) -> frozenset[bytes]:
    """Nodes with more than one in ``TOP_NODES`` of a sample's turns below or at them, each
    conversation counting once: at most ``TOP_NODES`` nodes of 16 bytes."""
    rows = turns.count()
    share = min(1.0, SAMPLE_TURNS / max(rows, 1))
    chosen = F.pmod(F.xxhash64("_key"), F.lit(1 << 20)) < int(share * (1 << 20))
    counts = chained(turns.where(chosen)).groupBy("node").count()
    least = max(int(rows * share), 1) / TOP_NODES
    found = counts.where(F.col("count") > max(least, 1)).orderBy(F.desc("count")).limit(TOP_NODES)
    return frozenset(bytes(r.node) for r in found.select("node").collect())


TOTALS = "n_children long, n_leaves long, saved_tokens long"
_NODE = ["node", "parent", "depth", "conv", "n_convs"]


def time_forward(nodes: DataFrame) -> DataFrame:
    """The nodes with their subtrees' totals and their parents' smallest member.

    Every partition of ``nodes`` holds whole trees, sorted by falling depth and node. Its totals
    are what each node brings itself: its saved tokens, and what it got from elsewhere. A node
    leaves when its parent has its turn, or without one when the turn of its parent is past.
    """
    kind = to_arrow_type(nodes.schema["conv"].dataType)
    names = [*_NODE, "n_children", "n_leaves", "saved_tokens", "parent_conv"]
    types = [pa.binary(), pa.binary(), pa.int64(), kind, *[pa.int64()] * 4, kind]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queue = SpillingQueue()
        done: list[tuple] = []

        def full() -> pa.RecordBatch:
            columns = zip(*done, strict=True) if done else [[]] * len(names)
            batch = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)
            done.clear()
            return batch

        for batch in batches:
            for node, parent, depth, conv, members, children, leaves, saved in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                for _, waits_for, child in queue.upto((-depth, node)):
                    if waits_for == node:
                        children, leaves, saved = children + 1, leaves + child[6], saved + child[7]
                    done.append((*child, conv if waits_for == node else None))
                    if len(done) >= 10_000:
                        yield full()
                queue.push((1 - depth, parent or b"", (node, parent, depth, conv, members, children, leaves or 1, saved)))
        for _, _, child in queue.upto((1,)):
            done.append((*child, None))
            if len(done) >= 10_000:
                yield full()
        yield full()

    name = nodes.schema["conv"].dataType.simpleString()
    schema = f"node binary, parent binary, depth long, conv {name}, n_convs long, {TOTALS}, parent_conv {name}"
    return nodes.select(*_NODE, "n_children", "n_leaves", "saved_tokens").mapInArrow(run, schema)


def ends_digest(ends: DataFrame) -> DataFrame:
    """(node, ends_sha256): SHA-256 of the keys (_key) in rising order, joined by commas.

    Keys are sorted and joined in pieces by many tasks; a node's pieces are hashed in a row.
    """
    sorted_ends = ends.repartitionByRange("node", "_key").sortWithinPartitions("node", "_key")
    kind = ends.schema["_key"].dataType

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        for batch in batches:
            now, first, held = None, None, []
            for node, key in zip(batch["node"].to_pylist(), batch["_key"].to_pylist(), strict=True):
                if node != now or len(held) >= PIECE_KEYS:
                    if held:
                        rows.append((now, first, ",".join(held)))
                    now, first, held = node, key, []
                held.append(str(key))
            if held:
                rows.append((now, first, ",".join(held)))
            if rows:
                columns = zip(*rows, strict=True)
                types = [pa.binary(), to_arrow_type(kind), pa.string()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["node", "first", "keys"])
                rows = []

    pieces = sorted_ends.select("node", "_key").mapInArrow(join, f"node binary, first {kind.simpleString()}, keys string")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, state = None, None
        for batch in batches:
            found = []
            for node, keys in zip(batch["node"].to_pylist(), batch["keys"].to_pylist(), strict=True):
                if node != now:
                    if state:
                        found.append((now, state.hexdigest()))
                    now, state = node, hashlib.sha256(keys.encode())
                else:
                    state.update(f",{keys}".encode())
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], t) for i, t in enumerate((pa.binary(), pa.string()))], names=["node", "ends_sha256"])
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([now], pa.binary()), pa.array([state.hexdigest()])], names=["node", "ends_sha256"])

    ordered = pieces.repartition("node").sortWithinPartitions("node", "first").select("node", "keys")
    return ordered.mapInArrow(digest, "node binary, ends_sha256 string")


def prefix_trie(
    turns: DataFrame, key: str, turn: str, role: str, text: str, keys: DataFrame | None = None
) -> DataFrame:
    """One row for each node of the trie of all conversations, the root included.

    ``key`` is the smallest conversation that begins with the node's turns, ``parent_<key>`` the
    parent's (null for the root). Further: depth, n_convs (conversations that begin so),
    n_children, n_leaves (nodes without children in the subtree, which includes the node itself),
    saved_tokens (words that need no second reading in the subtree: each node's last text, once for
    every conversation but one) and ends_sha256 (of the conversations that end there).

    Null roles and texts count as empty. Rows with the same ``turn`` are ordered by a digest of
    role and text, null turns come first. ``keys`` has all conversations, with those that have no
    turns; without it, those of ``turns``. A null key is no conversation. No conversation, no rows.
    """
    size = lambda c: F.octet_length(c).cast("string")
    who, said = (F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")) for c in (role, text))
    digest = F.unhex(F.sha2(F.concat(size(who), F.lit(":"), who, said).cast("binary"), 256))
    hashed = turns.where(F.col(f"`{key}`").isNotNull()).select(
        F.col(f"`{key}`").alias("_key"), F.col(f"`{turn}`").alias("_order"), digest.alias("digest"), F.regexp_count(said, F.lit(WORD)).cast("long").alias("words")
    )
    hashed = stage(hashed, "turns")
    present = hashed.select("_key").distinct()
    everyone = present if keys is None else keys.select(F.col(f"`{key}`").alias("_key")).dropna().distinct()
    everyone = stage(everyone, "conversations")
    top = shared_openings(hashed, everyone.count())
    steps = stage(chained(hashed, top), "trie-steps")

    silent = everyone.join(present, "_key", "left_anti").select(F.lit(ROOT).alias("node"), "_key")
    ends = ends_digest(steps.where("final").select("node", "_key").unionByName(silent))
    members = [F.min("_key").alias("conv"), F.count("_key").alias("n_convs")]
    same = [F.first(c).alias(c) for c in ("parent", "shard", "depth", "words")]
    zeros = [F.lit(0).cast("long").alias(c) for c in ("n_children", "n_leaves")]
    own = ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens")
    nodes = stage(steps.groupBy("node").agg(*members, *same).select(*_NODE, "shard", *zeros, own), "trie-nodes")

    in_shards = nodes.where("shard is not null").repartition("shard").sortWithinPartitions(F.desc("depth"), "node")
    below = stage(time_forward(in_shards), "trie-shards")
    # Roots of shards are the nodes that found no parent there; each parent gets one row.
    sent = below.where("parent_conv is null").groupBy(F.col("parent").alias("node")).agg(
        F.count("node").alias("got"), F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("saved")
    )
    root = everyone.agg(*members).where("n_convs > 0").select(
        F.lit(ROOT).alias("node"), F.lit(None).cast("binary").alias("parent"), F.lit(0).cast("long").alias("depth"),
        "conv", "n_convs", *zeros, F.lit(0).cast("long").alias("saved_tokens"),
    )
    add = lambda a, b: (F.col(a) + F.coalesce(b, F.lit(0))).alias(a)
    above = (
        nodes.where("shard is null").drop("shard").unionByName(root).join(sent, "node", "left")
        .select(*_NODE, add("n_children", "got"), add("n_leaves", "leaves"), add("saved_tokens", "saved"))
        .repartition(1)  # at most TOP_NODES and the root
        .sortWithinPartitions(F.desc("depth"), "node")
    )
    above = stage(time_forward(above), "trie-top")
    parents = F.broadcast(above.select(F.col("node").alias("parent"), F.col("conv").alias("_above")))  # as few
    placed = below.join(parents, "parent", "left").withColumn("parent_conv", F.coalesce("parent_conv", "_above"))
    return (
        placed.drop("_above").unionByName(above).join(ends, "node", "left")
        .select(
            F.col("conv").alias(key), "depth", F.col("parent_conv").alias(f"parent_{key}"), "n_convs", "n_children", "n_leaves", "saved_tokens",
            F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
        )
    )
