"""Distributed operators checked against brute force on small rows and the test tables."""

import hashlib
import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerline.operators import graph as operators_graph
from ledgerline.operators.graph import pagerank
from ledgerline.operators.joins import hot_keys, salted_join
from ledgerline.operators import joins
from ledgerline.operators.sequence import sliding_window
from ledgerline.operators.topk import top_k_per_group
from ledgerline.plans import accounts, activity, approx, etl, graph
from ledgerline.spec import TRANSACTIONS


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_sliding_window_matches_single_window(spark):
    rnd = random.Random(1)
    data = [(rnd.randrange(50), f"h{rnd.randrange(5)}", rnd.choice([None, rnd.randrange(100)])) for _ in range(400)]
    df = spark.createDataFrame(data, "n long, h string, v long").distinct()
    agg = lambda w: [F.avg("v").over(w).alias("a"), F.count(F.lit(1)).over(w).alias("c")]
    got = sliding_window(df, ["n", "h", "v"], 7, agg, chunk_rows=16)
    w = Window.orderBy("n", "h", "v").rowsBetween(-7, 0)
    assert rows(got) == rows(df.select("*", *agg(w)))


def test_top_k_per_group_matches_plain_ranking(spark):
    rnd = random.Random(2)
    data = [(rnd.randrange(4), f"a{rnd.randrange(300)}", rnd.randrange(20)) for _ in range(2000)]
    df = spark.createDataFrame(data, "g int, who string, n int").groupBy("g", "who").agg(F.sum("n").alias("n"))
    order = [F.desc("n"), F.asc("who")]
    got = top_k_per_group(df, ["g"], order, "who", 5, buckets=8)
    w = Window.partitionBy("g").orderBy(*order)
    want = df.withColumn("rank", F.row_number().over(w)).where("rank <= 5")
    assert rows(got.select("g", "who", "n", "rank")) == rows(want.select("g", "who", "n", "rank"))


def test_salted_join_equals_plain_join(spark):
    # One hot key holding most of the rows.
    big = spark.createDataFrame(
        [("hot" if i % 3 else f"k{i % 17}", i) for i in range(3000)], "k string, i int"
    )
    small = spark.createDataFrame([("hot", 1), ("k1", 2), ("k5", 3)], "k string, x int")
    hot = hot_keys(big, ["k"], max_hot=10)
    assert [r.k for r in hot.collect()] == ["hot"]
    for how in ("inner", "left"):
        plain = rows(big.join(small, "k", how).select("k", "i", "x"))
        assert rows(salted_join(big, small, ["k"], hot, how).select("k", "i", "x")) == plain


def test_busier_keys_get_more_salts(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 50)
    busy = spark.range(3000).selectExpr("if(id % 3 = 0, null, if(id % 3 = 1, 'a', 'b' || id % 2)) as k", "id as i")
    hot = hot_keys(busy, ["k"], max_hot=10)
    assert {r.k: r._salts for r in hot.collect()} == {None: 20, "a": 20, "b0": 16, "b1": 16}
    names = spark.createDataFrame([("a", 1), ("b1", 2), ("b1", 3), (None, 4)], "k string, x int")
    for how in ("inner", "left"):
        assert rows(salted_join(busy, names, ["k"], hot, how).select("k", "i", "x")) == rows(
            busy.join(names, "k", how).select("k", "i", "x")
        )


def test_approximate_counts_within_bounds(spark, sf001):
    exact = {r.block_date: r.active_addresses for r in activity.daily_active_addresses(spark, sf001).collect()}
    est = {r.block_date: r.active_addresses_estimate for r in approx.daily_active_addresses_approx(spark, sf001).collect()}
    assert est.keys() == exact.keys()
    for d, n in exact.items():
        if n <= 1000:
            assert est[d] == n
        assert abs(est[d] - n) <= 0.1 * n
    senders = etl.transactions_clean(spark, sf001).select("from_address").distinct().count()
    assert approx.distinct_senders_approx(spark, sf001).first()[0] == senders


def test_approximate_counts_include_empty_addresses(spark, scratch):
    # Made-up senders: one that is empty once its spaces are trimmed, and two others.
    made = [("   ", "2026-01-05"), ("a", "2026-01-05"), ("b", "2026-01-05")]
    rows = spark.createDataFrame(made, "from_address string, date string")
    columns = {f.raw: F.lit(None).cast(f.data_type) for f in TRANSACTIONS.fields if f.raw != "from_address"}
    rows.withColumns(columns).withColumn("block_timestamp", F.lit(1767600000)).write.parquet(f"{scratch}/chain_txs.parquet")
    assert approx.distinct_senders_approx(spark, scratch).first()[0] == 3
    assert approx.daily_active_addresses_approx(spark, scratch).first().active_addresses_estimate == 3


def test_percentiles_within_rank_error(spark, sf001):
    entries = activity._price_entries(spark, sf001, etl.DateRange())
    prices = {}
    for r in entries.select("block_date", "gas_price").collect():
        prices.setdefault(r.block_date, []).append(r.gas_price)
    for r in approx.gas_price_percentiles_approx(spark, sf001).collect():
        values = sorted(prices[r.block_date])
        n = len(values)
        assert r.transactions == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert min(abs(p - target) for p in positions) <= 0.01 * n + 1


def test_heavy_hitters_and_sample(spark, sf001):
    entries = etl.transactions_clean(spark, sf001).where("to_address is not null").select(
        "hash", "block_hash", "to_address").distinct()
    total = entries.count()
    shares = {r.to_address: r.n / total for r in entries.groupBy("to_address").agg(F.count("*").alias("n")).collect()}
    got = {r.to_address: r.estimated_share for r in approx.heavy_hitter_receivers_approx(spark, sf001).collect()}
    assert {a for a, s in shares.items() if s >= 0.011} <= set(got)
    assert all(shares[a] >= 0.009 and abs(shares[a] - s) <= 0.001 for a, s in got.items())
    one = rows(approx.daily_tx_sample(spark, sf001, fraction=0.2, seed=5))
    assert one == rows(approx.daily_tx_sample(spark, sf001, fraction=0.2, seed=5))
    assert all(c == 1 for c in one.values())
    n = sum(1 for _ in etl.transactions_extract(spark, sf001).collect())
    assert 0.1 * n < sum(one.values()) < 0.3 * n


def test_clusters_and_pagerank_against_brute_force(spark, sf001):
    txs = etl.transactions_clean(spark, sf001).select("hash", "block_hash", "from_address", "to_address").collect()
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in txs:
        for a in (r.from_address, r.to_address):
            if a is not None:
                parent.setdefault(a, a)
        if r.from_address is not None and r.to_address is not None:
            a, b = find(r.from_address), find(r.to_address)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = {x: find(x) for x in parent}
    sizes = Counter(comp.values())
    smallest = {}
    for x, c in comp.items():
        smallest[c] = min(smallest.get(c, x), x)
    got = {r.address: (r.cluster, r.cluster_size) for r in graph.address_clusters(spark, sf001).collect()}
    assert got == {x: (smallest[c], sizes[c]) for x, c in comp.items()}

    nodes = sorted(parent)
    idx = {x: i for i, x in enumerate(nodes)}
    entries = {tuple(r) for r in txs}
    weights = Counter((idx[f], idx[t]) for _, _, f, t in entries if f is not None and t is not None)
    n = len(nodes)
    out = np.zeros(n)
    for (a, _), w in weights.items():
        out[a] += w
    rank = np.full(n, 1 / n)
    for _ in range(2000):
        new = np.full(n, 0.15 / n) + 0.85 * rank[out == 0].sum() / n
        for (a, b), w in weights.items():
            new[b] += 0.85 * rank[a] * w / out[a]
        done = np.max(np.abs(new - rank) / rank) < 1e-13
        rank = new
        if done:
            break
    pr = {r.address: r.rank for r in graph.address_pagerank(spark, sf001).collect()}
    assert max(abs(pr[x] - rank[idx[x]]) / rank[idx[x]] for x in nodes) < 1e-8


def test_reachability_against_brute_force(spark, sf001):
    txs = etl.transactions_clean(spark, sf001).where("value > 0").select("from_address", "to_address").collect()
    adj = {}
    for r in txs:
        if r.from_address is not None and r.to_address is not None:
            adj.setdefault(r.from_address, set()).add(r.to_address)
    sources = sorted(adj, key=lambda a: (-len(adj[a]), a))[:3] + ["0xnot-an-address"]
    want = {}
    for s in sources:
        frontier, seen = {s}, {}
        for hop in (1, 2, 3):
            nxt = {b for a in frontier for b in adj.get(a, ())}
            new = {b for b in nxt if b not in seen}
            for b in new:
                seen[b] = hop
            frontier = new
        for b, h in seen.items():
            want[(s, b)] = h
    got = {(r.source, r.address): r.hops for r in graph.funds_reachability(spark, sf001, sources=sources).collect()}
    assert got == want


def test_reached_pairs_are_kept_as_numbers(spark, monkeypatch):
    kept, stage = {}, operators_graph.stage
    monkeypatch.setattr(operators_graph, "stage", lambda df, label: kept.setdefault(label, df.dtypes) and stage(df, label))
    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "a"), ("c", "d"), ("d", "e")], "src string, dst string")
    found = operators_graph.reachable_within(spark.createDataFrame([("a",), ("x",)], "source string"), edges, 3)
    assert {tuple(r) for r in found.collect()} == {("a", "b", 1), ("a", "c", 2), ("a", "a", 3), ("a", "d", 3)}
    assert all(kind != "string" for label in ("reach", "reach-all") for _, kind in kept[label])


def test_reach_estimates_are_close_for_every_source(spark, sf001):
    exact = Counter(r.source for r in graph.funds_reachability(spark, sf001).collect())
    estimates = {r.source: r.reached for r in graph.funds_reachability_sources(spark, sf001).collect()}
    assert estimates.keys() == exact.keys()
    errors = sorted(abs(estimates[s] - n) / n for s, n in exact.items())
    assert errors[int(0.95 * len(errors))] <= 0.1 and errors[-1] <= 0.3


def test_enclosed_transactions_with_several_places_count_once(spark, scratch):
    # Made-up block: b's first transaction is recorded at two places inside a's span.
    places = [("1", "a", 0), ("2", "b", 1), ("2", "b", 2), ("3", "c", 3), ("4", "a", 4), ("5", "b", 5)]
    rows = [("2026-01-05", h, "k", s, "to", i) for h, s, i in places]
    columns = "date string, hash string, block_hash string, from_address string, to_address string, transaction_index long"
    spark.createDataFrame(rows * 2, columns).write.parquet(f"{scratch}/chain_txs.parquet")
    got = {(r.from_address, r.first_index, r.last_index, r.enclosed)
           for r in accounts.sandwich_candidates(spark, scratch).collect()}
    assert got == {("a", 0, 4, 2), ("b", 1, 5, 2)}


def test_ranks_settle_as_soon_as_nothing_moves(spark):
    nodes = spark.createDataFrame([(n,) for n in "abcd"], "node string")
    edges = spark.createDataFrame([("a", "b", 1.0), ("b", "c", 3.0), ("b", "d", 1.0)], "src string, dst string, weight double")
    got = {r.node: r.rank for r in pagerank(nodes, edges, max_iterations=5).collect()}
    b = 1 + 0.85
    sums = {"a": 1, "b": b, "c": 1 + 0.85 * b * 0.75, "d": 1 + 0.85 * b * 0.25}
    assert all(math.isclose(got[n], s / sum(sums.values())) for n, s in sums.items())


def test_addresses_are_found_without_shuffling_whole_rows(spark, sf001):
    nodes = graph._nodes(graph._clean_txs(spark, sf001, None, None))
    plan = nodes._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
