"""Transaction-graph jobs: address clusters, PageRank and funds reachability."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.text import trim_spaces
from ledgerline.operators import graph
from ledgerline.operators.joins import hot_keys, salted_join
from ledgerline.operators.staging import stage
from ledgerline.plans.etl import _range, clean_table
from ledgerline.sources.raw import read_raw, table_path
from ledgerline.spec import TRANSACTIONS


def _clean_txs(spark: SparkSession, source: str, start, end) -> DataFrame:
    """Clean transactions, repeats included: every job here keeps distinct pairs or entries, which
    takes a shuffle of a few columns instead of whole rows."""
    return clean_table(spark, source, TRANSACTIONS, _range(start, end), dedup="none")


def _nodes(txs: DataFrame) -> DataFrame:
    sides = txs.select(F.col("from_address").alias("node")).unionByName(
        txs.select(F.col("to_address").alias("node"))
    )
    return sides.where(F.col("node").isNotNull()).distinct()


def _value_edges(txs: DataFrame) -> DataFrame:
    """Distinct (src, dst) pairs between which value moved."""
    both = F.col("from_address").isNotNull() & F.col("to_address").isNotNull()
    edges = txs.where(both & (F.col("value") > 0))
    return edges.select(
        F.col("from_address").alias("src"), F.col("to_address").alias("dst")
    ).distinct()


def address_clusters(spark: SparkSession, source: str, start=None, end=None) -> DataFrame:
    """Connected groups of addresses (transactions in either direction), labelled by the
    smallest address, with their sizes."""
    txs = _clean_txs(spark, source, start, end)
    edges = (
        txs.where(F.col("from_address").isNotNull() & F.col("to_address").isNotNull())
        .select(F.col("from_address").alias("src"), F.col("to_address").alias("dst"))
        .distinct()
    )
    labels = graph.connected_components(_nodes(txs), edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("address"), F.col("label").alias("cluster"), "cluster_size"
    )


def address_pagerank(spark: SparkSession, source: str, start=None, end=None) -> DataFrame:
    """PageRank of addresses; edge weight = distinct transactions from one to the other."""
    txs = _clean_txs(spark, source, start, end)
    edges = (
        txs.where(F.col("from_address").isNotNull() & F.col("to_address").isNotNull())
        .select("hash", "block_hash", "from_address", "to_address")
        .distinct()
        .groupBy(F.col("from_address").alias("src"), F.col("to_address").alias("dst"))
        .agg(F.count(F.lit(1)).cast("double").alias("weight"))
    )
    ranks = graph.pagerank(_nodes(txs), edges)
    return ranks.select(F.col("node").alias("address"), "rank")


def funds_reachability(
    spark: SparkSession,
    source: str,
    start=None,
    end=None,
    sources: list[str] | None = None,
    max_hops: int = 3,
) -> DataFrame:
    """Addresses reachable from each source within ``max_hops`` value transfers.

    Without explicit sources, every address that sends value is traced.
    """
    edges = stage(_value_edges(_clean_txs(spark, source, start, end)), "value-edges")
    if sources is None:
        starts = edges.select(F.col("src").alias("source")).distinct()
    else:
        starts = spark.createDataFrame([(s,) for s in sources], "source string")
    reached = graph.reachable_within(starts, edges, max_hops)
    return reached.select("source", F.col("node").alias("address"), F.col("hops").cast("int"))


def funds_reachability_sources(
    spark: SparkSession, source: str, start=None, end=None, max_hops: int = 3
) -> DataFrame:
    """For every address that sends value, about how many addresses it reaches within
    ``max_hops`` transfers.

    Receivers are kept as sketches of bounded size (standard error about 2%), which move one
    edge back per hop; no pair of source and reached address is ever written out.
    """
    edges = _value_edges(_clean_txs(spark, source, start, end))
    reached = graph.reach_sketches(edges, max_hops)
    return reached.select(
        F.col("src").alias("source"), F.hll_sketch_estimate("sketch").alias("reached")
    )


def address_triangles(spark: SparkSession, source: str, start=None, end=None) -> DataFrame:
    """Per address: its counterparties, and how many pairs of them deal with each other too.

    ``clustering`` is their share of all such pairs, null for a single counterparty.
    """
    txs = _clean_txs(spark, source, start, end)
    edges = txs.select(F.col("from_address").alias("src"), F.col("to_address").alias("dst")).dropna()
    pairs = F.col("neighbours") * (F.col("neighbours") - 1) / 2
    return graph.triangles(edges).select(
        F.col("node").alias("address"), "neighbours", "triangles",
        F.when(F.col("neighbours") > 1, F.col("triangles") / pairs).alias("clustering"),
    )


def wallet_origins(spark: SparkSession, source: str) -> DataFrame:
    """Who funded each sender before it first sent anything, and where that line begins.

    The funder is the sender of the last transfer of value before then; the origin is reached by
    going from funder to funder. ``hops`` counts them.
    """
    texts = ["hash", "from_address", "to_address"]
    place = ["block_number", "transaction_index"]
    raw = read_raw(spark, table_path(source, TRANSACTIONS.raw_table), None, [*texts, *place, "value", "receipt_status"])
    txs = raw.select(*[trim_spaces(F.col(c)).alias(c) for c in texts], F.struct(*place).alias("at"), "value", "receipt_status")
    starts = stage(txs.groupBy("from_address").agg(F.min("at").alias("start")), "first-sent")
    moved = (F.col("value") > 0) & ~F.isnan("value") & F.coalesce(F.col("receipt_status") != 0, F.lit(True))
    transfers = txs.where(moved & F.col("to_address").isNotNull()).select(
        F.col("to_address").alias("address"), "at", "hash", F.col("from_address").alias("funder")
    )
    hubs = stage(hot_keys(transfers, ["address"]), "funded-hubs")
    early = salted_join(
        transfers, starts.withColumnRenamed("from_address", "address"), ["address"], spread_by=["hash"], hot=hubs
    ).where("at < start")
    funders = early.groupBy("address").agg(F.max(F.struct("at", "hash", "funder")).alias("last"))
    links = starts.join(funders, F.col("from_address") == F.col("address"), "left").select(
        F.col("from_address").alias("node"), F.col("last.funder").alias("next")
    )
    links = stage(links, "funders")
    return graph.chain_ends(links).join(links, "node").select(
        F.col("node").alias("from_address"), F.col("next").alias("funder"), F.col("last").alias("origin"), F.col("steps").alias("hops")
    )
