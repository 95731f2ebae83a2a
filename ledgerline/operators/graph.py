"""Iterative graph algorithms over edge DataFrames.

Every iteration is a few joins and grouped aggregates; its result is staged in the
shared scratch folder, which cuts the lineage (plans do not grow with the iteration count)
and makes a lost executor cost one iteration's recomputation at most. Convergence is
decided from one aggregate row per iteration. Joins from node state to edges salt the hub
addresses (found once, at most a bounded number), which carry a large share of all edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.joins import hot_keys, salted_join
from ledgerline.operators.staging import stage


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its component.

    ``nodes``: (node); ``edges``: (src, dst), direction ignored. Returns (node, label);
    a node without edges is its own label.
    """
    labels = component_labels(edges)
    return nodes.select("node").distinct().join(labels, "node", "left").select(
        "node", F.coalesce("label", "node").alias("label")
    )


def component_labels(edges: DataFrame) -> DataFrame:
    """(node, label) of every node that has an edge to another one.

    Alternates two steps on the edge list until it no longer changes. The large-star step
    links each node's larger neighbours to the smallest node it knows; the small-star step
    does the same with its smaller neighbours and itself. Both keep components connected, and
    the list ends as one star around the smallest node of each component, after a number
    of rounds that grows with the logarithm of the size, for long paths too. Every step is
    an aggregation and a join on one node, so Spark can split a hub's rows over tasks.
    """
    larger, smaller = F.greatest("src", "dst"), F.least("src", "dst")
    current = stage(
        edges.where(F.col("src") != F.col("dst")).select(larger.alias("u"), smaller.alias("v")).distinct(),
        "components",
    )
    before = None
    while (now := _checksum(current)) != before:
        before = now
        both = current.unionByName(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m"))
        large = (
            both.where(F.col("v") > F.col("u"))
            .join(least, "u")
            .select(F.col("v").alias("u"), F.least("u", "m").alias("v"))
            .distinct()
        )
        large = stage(large, "components")
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (
            large.join(least, "u")
            .where(F.col("v") != F.col("m"))
            .select(F.col("v").alias("u"), F.col("m").alias("v"))
            .unionByName(least.select("u", F.col("m").alias("v")))
            .distinct()
        )
        current = stage(small, "components")
    stars = current.select(F.col("u").alias("node"), F.col("v").alias("label"))
    return stars.unionByName(stars.select(F.col("label").alias("node"), "label").distinct())


def _checksum(edges: DataFrame) -> tuple:
    """Equal for equal edge lists in any order."""
    mixed = F.xxhash64("u", "v").cast("decimal(20,0)")
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(mixed)).first())


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
    max_iterations: int = 300,
) -> DataFrame:
    """Weighted PageRank with dangling nodes' rank spread evenly over all nodes.

    ``nodes``: (node); ``edges``: (src, dst, weight). Returns (node, rank), summing to 1.

    What dangling nodes spread only scales all ranks alike. So every node starts with one unit and
    passes ``damping`` of what it gets on along its edges, and the sums are scaled in the end. Only
    edges between senders are followed again and again, and only while something still moves; the
    other nodes get their share once. Iterates until no sum changes by more than ``tolerance``
    relative.
    """
    edges = stage(edges, "pr-edges")
    out = edges.groupBy("src").agg(F.sum("weight").alias("out"))
    senders = stage(out.withColumn("id", F.monotonically_increasing_id()), "pr-senders")
    transitions = stage(
        edges.join(senders, "src").select(F.col("id").alias("src"), "dst", (F.col("weight") / F.col("out")).alias("p")),
        "pr-transitions",
    )
    numbers = senders.select(F.col("src").alias("dst"), "id")
    between = stage(transitions.join(numbers, "dst").select("src", F.col("id").alias("dst"), "p"), "pr-between")
    hubs = stage(hot_keys(between, ["src"]), "pr-hubs")
    state = stage(senders.select("id", F.lit(1.0).alias("total"), F.lit(1.0).alias("added")), "pr-state")
    for _ in range(max_iterations):
        moving = state.where("added > 0").select(F.col("id").alias("src"), "added")
        passed = (
            salted_join(between, moving, ["src"], spread_by=["dst"], hot=hubs)
            .groupBy(F.col("dst").alias("id"))
            .agg((F.lit(damping) * F.sum(F.col("added") * F.col("p"))).alias("more"))
        )
        more = F.coalesce("more", F.lit(0.0))
        state = stage(
            state.join(passed, "id", "left").select("id", (F.col("total") + more).alias("total"), more.alias("added")),
            "pr-state",
        )
        delta = state.agg(F.max(F.col("added") / F.col("total"))).first()[0]
        if delta is None or delta < tolerance:
            break
    else:
        raise RuntimeError(f"ranks still change after {max_iterations} iterations")
    totals = state.select(F.col("id").alias("src"), "total")
    hubs = stage(hot_keys(transitions, ["src"]), "pr-hubs")
    given = (
        salted_join(transitions, totals, ["src"], spread_by=["dst"], hot=hubs)
        .groupBy(F.col("dst").alias("node"))
        .agg(F.sum(F.col("total") * F.col("p")).alias("given"))
    )
    sums = stage(
        nodes.join(given, "node", "left").select(
            "node", (F.lit(1.0) + F.lit(damping) * F.coalesce("given", F.lit(0.0))).alias("sum")
        ),
        "pr-sums",
    )
    whole = sums.agg(F.sum("sum")).first()[0] or 1.0
    return sums.select("node", (F.col("sum") / F.lit(whole)).alias("rank"))


def reachable_within(sources: DataFrame, edges: DataFrame, max_hops: int) -> DataFrame:
    """(source, node, hops): nodes reachable from each source by 1..max_hops directed
    edges, with the fewest hops. A source reaches itself only through a cycle.

    Breadth-first over numbers instead of names. Only nodes with edges going out are followed from
    hop to hop; what all of them lead to is joined once, and gets its names in the end.
    """
    ends = edges.select("src").unionByName(edges.select(F.col("dst").alias("src"))).distinct()
    names = stage(ends.select(F.col("src").alias("name"), F.monotonically_increasing_id().alias("id")), "reach-names")
    number = lambda column: names.select(F.col("name").alias(column), F.col("id").alias(f"{column}_id"))
    numbered = edges.join(number("src"), "src").join(number("dst"), "dst")
    by_node = stage(numbered.select(F.col("src_id").alias("node"), F.col("dst_id").alias("dst")), "reach-edges")
    onward = stage(by_node.join(by_node.select(F.col("node").alias("dst")).distinct(), "dst", "left_semi"), "reach-onward")
    hubs = stage(hot_keys(by_node, ["node"]), "reach-hubs")
    frontier = sources.distinct().join(number("source"), "source").select(F.col("source_id").alias("source"), F.col("source_id").alias("node"))
    frontier = stage(frontier, "reach")
    seen, passed = frontier, frontier.withColumn("hops", F.lit(1))
    for hop in range(2, max_hops + 1):
        step = (
            salted_join(onward, frontier, ["node"], spread_by=["dst"], hot=hubs)
            .select("source", F.col("dst").alias("node"))
            .distinct()
        )
        frontier = stage(step.join(seen, ["source", "node"], "left_anti"), "reach")
        seen = seen.unionByName(frontier)
        passed = passed.unionByName(frontier.withColumn("hops", F.lit(hop)))
    reached = salted_join(by_node, passed, ["node"], spread_by=["dst"], hot=hubs)
    reached = stage(reached.groupBy("source", "dst").agg(F.min("hops").alias("hops")), "reach-all")
    named = reached.join(names.select(F.col("id").alias("dst"), F.col("name").alias("node")), "dst")
    return named.join(names.select(F.col("id").alias("source"), "name"), "source").select(F.col("name").alias("source"), "node", "hops")


def reach_sketches(edges: DataFrame, max_hops: int, lg_k: int = 11) -> DataFrame:
    """(src, sketch): an HLL sketch of the nodes that 1..max_hops directed edges lead to."""
    edges = stage(edges, "sketch-edges")
    hubs = stage(hot_keys(edges, ["dst"]), "sketch-hubs")
    name = F.concat(F.lit("."), F.col("dst").cast("string"))  # a sketch skips empty text
    direct = stage(edges.groupBy("src").agg(F.hll_sketch_agg(name, lg_k).alias("sketch")), "sketch")
    reached = direct
    for _ in range(max_hops - 1):
        behind = reached.select(F.col("src").alias("dst"), "sketch")
        further = salted_join(edges, behind, ["dst"], spread_by=["src"], hot=hubs)
        reached = stage(
            direct.unionByName(further.select("src", "sketch"))
            .groupBy("src")
            .agg(F.hll_union_agg("sketch").alias("sketch")),
            "sketch",
        )
    return reached


def triangles(edges: DataFrame) -> DataFrame:
    """(node, neighbours, triangles) of every node that has an edge to another one.

    ``edges``: (src, dst), direction and repeats ignored. Each edge points to its node with more
    neighbours, so no node has more than about the square root of twice the edges going out, hubs
    included; pairs of these are looked up among the edges.
    """
    links = edges.where("src != dst").select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
    links = stage(links.distinct(), "links")
    ends = links.select(F.explode(F.array("a", "b")).alias("node"))
    degrees = stage(ends.groupBy("node").agg(F.count("node").alias("neighbours")), "degrees")
    side = lambda name: degrees.select(F.col("node").alias(name), F.struct("neighbours", "node").alias(f"_{name}"))
    ranked = links.join(side("a"), "a").join(side("b"), "b")
    out = stage(ranked.select(F.least("_a", "_b").alias("low"), F.greatest("_a", "_b").alias("high")), "directed-links")
    wedges = out.alias("x").join(out.alias("y"), "low").where("x.high < y.high").select(
        F.col("low.node").alias("node"), F.col("x.high").alias("low"), F.col("y.high").alias("high")
    )
    closed = wedges.join(out, ["low", "high"]).select(F.explode(F.array("node", "low.node", "high.node")).alias("node"))
    counts = closed.groupBy("node").agg(F.count("node").alias("triangles"))
    return degrees.join(counts, "node", "left").select("node", "neighbours", F.coalesce("triangles", F.lit(0)).alias("triangles"))


def chain_ends(links: DataFrame) -> DataFrame:
    """(node, last, steps): where going from node to ``next`` ends, and after how many steps.

    ``links``: (node, next), one row for each node, next null at an end, without circles. Every
    round doubles how far each node sees, so long chains take few rounds.
    """
    state = stage(
        links.select("node", F.coalesce("next", "node").alias("last"), F.col("next").isNotNull().cast("int").alias("steps")),
        "chains",
    )
    while True:
        ahead = state.where("steps > 0").select(
            F.col("node").alias("last"), F.col("last").alias("_last"), F.col("steps").alias("_more")
        )
        hubs = stage(hot_keys(state, ["last"]), "chain-hubs")
        seen = salted_join(state, ahead, ["last"], how="left", spread_by=["node"], hot=hubs)
        moved = stage(
            seen.select(
                "node", F.coalesce("_last", "last").alias("last"),
                (F.col("steps") + F.coalesce("_more", F.lit(0))).alias("steps"), F.col("_more").isNotNull().alias("_moved"),
            ),
            "chains",
        )
        state = moved.drop("_moved")
        if moved.where("_moved").isEmpty():
            return state
