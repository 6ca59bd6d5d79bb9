"""Wallet transfer graph analysis: clustering, label propagation, and exploit tracing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lower, struct

from chainloom.entities.tags import EXCHANGE, EXPLOITER, get_addresses_in_category
from chainloom.functions.chain import chain_position
from chainloom.operators import graph
from chainloom.operators.placement import prepare_lookup
from chainloom.sources.scratch import materialize


def get_wallet_transfers(
    listed_transfers: DataFrame, transactions: DataFrame, labels: DataFrame
) -> DataFrame:
    """Return positive-quantity transfers between distinct ``source`` and ``target`` wallets.

    A wallet is an address that has signed a transaction, which excludes contracts. Exchanges are
    also excluded: like contracts, they are high-degree nodes that would connect unrelated users.
    """
    wallets = prepare_lookup(
        transactions.select(lower("from_address").alias("address"))
        .distinct()
        .join(get_addresses_in_category(labels, EXCHANGE), "address", "left_anti")
    )
    transfers = listed_transfers.filter("quantity > 0 AND sender <> receiver").select(
        col("sender").alias("source"),
        col("receiver").alias("target"),
        chain_position().alias("at"),
    )
    for endpoint in ("source", "target"):
        transfers = transfers.join(wallets.toDF(endpoint), endpoint, "left_semi")
    return transfers


def _build_undirected_edges(transfers: DataFrame) -> DataFrame:
    edges = transfers.selectExpr(
        "stack(2, source, target, target, source) AS (node, neighbour)"
    )
    return materialize(edges.distinct())


def cluster_addresses(transfers: DataFrame) -> DataFrame:
    """Cluster linked wallets by connected component, using the smallest address as cluster ID."""
    edges = _build_undirected_edges(transfers)
    node_components = materialize(graph.connected_components(edges))
    clusters = node_components.groupBy("component").agg(
        F.min("node").alias("cluster_id"), count("*").alias("cluster_size")
    )
    degrees = edges.groupBy("node").agg(count("*").alias("n_links"))
    return (
        node_components.join(prepare_lookup(clusters), "component")
        .join(degrees, "node")
        .selectExpr("node AS address", "cluster_id", "cluster_size", "n_links")
    )


def propagate_labels(
    transfers: DataFrame, labels: DataFrame, n_iterations: int = 10
) -> DataFrame:
    """Compute category scores for untagged wallets by label propagation over the transfer graph."""
    seeds = labels.selectExpr("address AS node", "category AS label")
    scores = graph.spread_labels(
        _build_undirected_edges(transfers), seeds, n_iterations
    )
    return scores.withColumnsRenamed({"node": "address", "label": "category"})


def trace_exploit_exposure(transfers: DataFrame, labels: DataFrame) -> DataFrame:
    """Find wallets that may have received funds from a known exploiter over any number of hops.

    Paths respect time order: transfers sent before a wallet was exposed do not propagate taint.
    """
    transfers = materialize(transfers)
    arrivals = graph.earliest_arrivals(
        transfers, get_addresses_in_category(labels, EXPLOITER).toDF("node")
    )
    exposed_wallets = arrivals.filter(isnotnull("since")).selectExpr("node AS target")
    return (
        graph.filter_moves_after_arrival(transfers, arrivals)
        .groupBy("target")
        .agg(
            F.min(struct("at", "source")).alias("first"), count("*").alias("n_tainted")
        )
        .join(exposed_wallets, "target", "left_semi")
        .selectExpr(
            "target AS address",
            "first.at.block_timestamp AS exposed_at",
            "first.at.transaction_hash",
            "first.source AS via_address",
            "n_tainted",
        )
    )
