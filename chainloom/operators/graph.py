"""Graph algorithms implemented as joins and aggregations over an edge table.

Adjacency lists are never collected, so a high-degree node needs no more memory than any other.
Iterations materialize their state in the shared scratch directory, which truncates lineage and
protects against executor loss.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_list,
    count,
    expr,
    inline,
    least,
    lit,
    struct,
)

from chainloom.operators.placement import broadcast_if_small, prepare_lookup
from chainloom.sources.scratch import materialize, release

STEPS_BETWEEN_WRITES = 5
MIN_LABEL_STEPS = 2

# A node with a single source and at most this many incoming moves is contracted as a relay.
# Traversing any other node costs one iteration.
MAX_RELAY_MOVES = 32


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component``, identified by the ID of one of its members.

    ``edges`` must be a materialized table of ``node`` and ``neighbour`` that contains every edge
    in both directions.

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020). Each node is assigned to the
    node with the smallest hash among itself and its neighbours, and the hash is reseeded in every
    iteration. The graph shrinks by a constant factor each time, so even a long chain converges in
    O(log n) iterations. The first iterations use the smallest node ID instead, which resolves most
    stars and cliques immediately.
    """
    contractions = []
    while not edges.isEmpty():
        step = len(contractions)
        hashed_nodes = (
            expr(f"struct(xxhash64({step}, {col}), {col} AS id)")
            for col in edges.columns
        )
        min_by_hash = F.min(least(*hashed_nodes))["id"]
        min_by_id = F.min(least(*edges.columns))
        representative = min_by_id if step < MIN_LABEL_STEPS else min_by_hash
        mapping = materialize(
            edges.groupBy("node").agg(representative.alias("component"))
        )
        contractions.append(mapping)
        lookup = broadcast_if_small(mapping)
        contracted = materialize(
            edges.join(lookup.toDF("node", "new_node"), "node")
            .join(lookup.toDF("neighbour", "new_neighbour"), "neighbour")
            .filter("new_node <> new_neighbour")
            .selectExpr("new_node AS node", "new_neighbour AS neighbour")
            .distinct()
        )
        if step:
            release(edges)
        edges = contracted

    components = edges.toDF("node", "component")
    for mapping in reversed(contractions):
        components = mapping.join(
            components.toDF("component", "root"), "component", "left"
        ).select("node", coalesce("root", "component").alias("component"))
    return components


def spread_labels(edges: DataFrame, seeds: DataFrame, n_steps: int) -> DataFrame:
    """Propagate seed labels and return the positive ``score`` per non-seed ``node`` and ``label``.

    A seed's score for its own label is fixed at 1. In each iteration, every other node takes the
    mean of its neighbours' scores. ``hops`` is the iteration in which the label first reached the
    node. ``edges`` has the same requirements as in :func:`connected_components`.
    """
    degrees = materialize(edges.groupBy("node").agg(count("*").alias("degree")))
    seeds = materialize(seeds.join(degrees, "node", "left_semi"))
    non_seed_edges = materialize(
        edges.join(broadcast_if_small(seeds), "node", "left_anti").join(
            broadcast_if_small(degrees), "node"
        )
    )
    seed_scores = seeds.selectExpr("node", "label", "1D AS score", "0 AS hops")
    scores = seed_scores.limit(0)
    for step in range(n_steps):
        if step and step % STEPS_BETWEEN_WRITES == 0:
            scores = materialize(scores)
        neighbour_scores = scores.unionByName(seed_scores).withColumnRenamed(
            "node", "neighbour"
        )
        scores = (
            non_seed_edges.join(neighbour_scores, "neighbour")
            .groupBy("node", "label")
            .agg(
                expr("sum(score) / max(degree) AS score"), expr("min(hops) + 1 AS hops")
            )
        )
    return scores


def _extend_routes_backward(routes: DataFrame, relay_routes: DataFrame) -> DataFrame:
    """Extend each route that starts at a relay back to the source of the relay's inbound route.

    Each of the route's ``trips`` takes the latest departure time among the inbound trips that
    reach the relay strictly before it departs, or is dropped if there are none. A route with no
    remaining trips gets a null source.
    """
    inbound_routes = relay_routes.selectExpr(
        "target AS source", "struct(source, trips) AS feed"
    )
    extended_trips_sql = """filter(
        transform(trips, trip -> struct(
            array_max(filter(feed.trips, earlier -> earlier.at < trip.departs).departs) AS departs,
            trip.at AS at
        )),
        trip -> trip.departs IS NOT NULL
    )"""
    return (
        routes.join(broadcast_if_small(inbound_routes), "source", "left")
        .withColumn("trips", expr(f"IF(feed IS NULL, trips, {extended_trips_sql})"))
        .selectExpr(
            "IF(feed IS NULL, source, IF(size(trips) > 0, feed.source, NULL)) AS source",
            "target",
            "trips",
            "feed IS NOT NULL AS was_extended",
        )
    )


def _contract_relays(moves: DataFrame, origins: DataFrame) -> DataFrame:
    """Convert each move to a route that ``departs`` from its nearest upstream non-relay node.

    A relay receives from a single source, like the fresh wallets used to launder funds. Routes
    double in length in each iteration (pointer jumping), so a chain of n relays takes O(log n)
    iterations.
    """
    trip = expr("struct(at AS departs, at)")
    relays = (
        moves.groupBy("target")
        .agg(
            expr(
                f"count(*) <= {MAX_RELAY_MOVES} AND min(source) = max(source) AS is_relay"
            )
        )
        .filter("is_relay")
        .join(origins.toDF("target"), "target", "left_anti")
    )
    inbound_moves = moves.join(prepare_lookup(relays), "target", "left_semi").groupBy(
        "source", "target"
    )
    relay_routes = materialize(inbound_moves.agg(collect_list(trip).alias("trips")))
    while True:
        previous_routes = relay_routes
        relay_routes = materialize(_extend_routes_backward(relay_routes, relay_routes))
        release(previous_routes)
        if relay_routes.filter("was_extended").isEmpty():
            routes = _extend_routes_backward(
                moves.withColumn("trips", array(trip)), relay_routes
            )
            return materialize(routes.select("source", "target", inline("trips")))


def earliest_arrivals(moves: DataFrame, origins: DataFrame) -> DataFrame:
    """Return each ``node`` reachable from ``origins`` with its earliest arrival time, ``since``.

    ``moves`` must be a materialized table of ``source``, ``target`` and a non-null time ``at``.
    Times must strictly increase along a path. ``since`` is null for the origins. Each iteration
    expands and writes only the frontier: the nodes whose arrival time is new or has just improved.
    """
    null_time = lit(None).cast(moves.schema["at"].dataType)
    frontier = materialize(origins.withColumn("since", null_time))
    routes = _contract_relays(moves, frontier.select("node"))
    frontiers = [frontier]
    while not frontier.isEmpty():
        arrivals = filter_moves_after_arrival(routes, frontier, "departs").groupBy(
            "target"
        )
        already_reached = expr("target = node AND (since IS NULL OR since <= at)")
        frontier = materialize(
            arrivals.agg(F.min("at").alias("at"))
            .join(reduce(DataFrame.union, frontiers), already_reached, "left_anti")
            .toDF("node", "since")
        )
        if len(frontiers) > STEPS_BETWEEN_WRITES:
            superseded = frontiers
            frontiers = [materialize(_merge_earliest_arrivals(frontiers))]
            release(*superseded)
        frontiers.append(frontier)
    return _merge_earliest_arrivals(frontiers)


def _merge_earliest_arrivals(arrivals: list[DataFrame]) -> DataFrame:
    # Nulls sort first inside a struct, so min() preserves the null arrival time of origins.
    earliest = F.min(struct("since"))["since"].alias("since")
    return reduce(DataFrame.union, arrivals).groupBy("node").agg(earliest)


def filter_moves_after_arrival(
    moves: DataFrame, arrivals: DataFrame, time_col: str = "at"
) -> DataFrame:
    """Return the moves whose source is an origin or was reached strictly before ``time_col``."""
    sources = broadcast_if_small(arrivals.selectExpr("node AS source", "since"))
    return (
        moves.join(sources, "source")
        .filter(f"since IS NULL OR {time_col} > since")
        .drop("since")
    )
