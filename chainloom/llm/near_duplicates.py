"""A Jaccard self-join on word shingles that returns clusters and link counts instead of pairs.

1. Documents with identical shingle sets are deduplicated into one node, so copies add no
   comparisons.
2. Nodes that share a MinHash LSH band become candidate pairs. Bayesian pruning drops unlikely
   pairs, and the rest connect the nodes into candidate clusters.
3. Only then are texts fetched, once per clustered node. Within a cluster, every pair that passes
   pruning is verified exactly.

Pairs are materialized only inside tasks, one chunk at a time; each task returns a spanning forest
and counts. Skewed buckets are first searched for cliques, whose internal pairs need no comparison.
Nodes that share only boilerplate are rebucketed by their rare shingles. A bucket or cluster that is
still too large for one task is split into blocks. Each pair of blocks (a tile) is a unit of work,
and is skipped if both blocks belong to the group's largest clique.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    struct,
)
from xxhash import xxh3_128_digest

from chainloom.llm.batches import (
    Batches,
    chunk_by_size,
    expand_counts,
    flatten,
    find_group_starts,
    map_batches,
    slice_batches,
    align_batches_to_groups,
)
from chainloom.llm.cliques import find_centres, find_cliques
from chainloom.llm.frames import ROW_KEY, row_key, store, clean_text_column
from chainloom.llm.minhash import VALUES_PER_BAND, Similarity
from chainloom.llm.prefixes import PREFIX_SCHEMA, find_prefixes, assign_prefix_buckets
from chainloom.operators.graph import connected_components
from chainloom.operators.placement import broadcast_if_small, prepare_lookup
from chainloom.sources.scratch import release

# Average block sizes for comparing signatures (buckets) and texts (clusters).
BUCKET_BLOCK_NODES = 4096
CLUSTER_BLOCK_NODES = 1024
CLUSTER_BLOCK_SHINGLES = 1 << 19

CROWDED_BUCKET_NODES = 512
PAIRS_PER_CHUNK = 1 << 16

_TILE_KEY = ["group", "low", "high"]


def _compute_signatures(batches: Batches, similarity: Similarity) -> Iterator[list]:
    for batch in slice_batches(batches):
        sets = similarity.shingle_sets(batch["text"])
        signatures = [row.tobytes() for row in similarity.signatures(sets)]
        yield [
            batch["key"],
            list(map(xxh3_128_digest, sets)),
            list(map(len, sets)),
            signatures,
        ]


def _assign_blocks(members: DataFrame, load: Column) -> DataFrame:
    """Assign each ``node`` a ``block`` in its ``group``, to pair with the first ``n_met`` blocks.

    ``load`` is the fraction of a block that a node occupies. The last blocks are reserved for the
    group's largest ``clique`` and are compared only with the blocks outside that clique.
    """
    clique_loads = members.groupBy("group", "clique").agg(F.sum(load).alias("load"))
    largest_clique = expr(
        "max(IF(clique IS NULL, NULL, struct(load, clique))) AS largest"
    )
    layouts = store(
        clique_loads.groupBy("group")
        .agg(F.sum("load").alias("load"), largest_clique)
        .selectExpr(
            "group",
            "largest.clique AS main_clique",
            "ceil(load - coalesce(largest.load, 0)) AS n_loose",
            "ceil(coalesce(largest.load, 0)) AS n_tight",
        )
    )
    assignments = members.join(layouts, "group").selectExpr(
        *members.columns,
        """IF(
            clique = main_clique,
            pmod(xxhash64(node), n_tight) + n_loose,
            pmod(xxhash64(node), n_loose)
        ) AS block""",
        "IF(clique = main_clique, n_loose, n_loose + n_tight) AS n_met",
    )
    return assignments.filter("n_met > 0")


def _tiles(blocks: DataFrame) -> DataFrame:
    """Replicate each node to every tile of its block, then partition and sort by tile."""
    return (
        blocks.withColumn("other", expr("explode(sequence(0, n_met - 1, 1))"))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .withColumn("clique", coalesce("clique", "node"))
        .drop("other", "n_met", "key")
        .repartition(*_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY, "block")
    )


def _iter_pair_chunks(tiles: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of row index pairs across each tile's two blocks, or within its single block.

    Pairs in the same clique are skipped because they are already known to match.
    """

    def get_group_ends(keys: list[str]) -> np.ndarray:
        bounds = np.r_[find_group_starts(tiles, keys), len(tiles)]
        return np.repeat(bounds[1:], np.diff(bounds))

    diagonal = tiles["low"].to_numpy() == tiles["high"].to_numpy()
    starts = np.where(
        diagonal, np.arange(len(tiles)) + 1, get_group_ends([*_TILE_KEY, "block"])
    )
    pair_counts = get_group_ends(_TILE_KEY) - starts
    cliques = tiles["clique"].to_numpy()
    for chunk in chunk_by_size(pair_counts, PAIRS_PER_CHUNK):
        rows, offsets = expand_counts(pair_counts[chunk])
        left = chunk.start + rows
        right = starts[chunk][rows] + offsets
        is_cross_clique = cliques[left] != cliques[right]
        yield left[is_cross_clique], right[is_cross_clique]


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Run union-find on the pairs in place, pointing each item at its component's minimum."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots[:] = grandparents


def _connect_candidates(batches: Batches, similarity: Similarity) -> Iterator[list]:
    """Yield a spanning forest of the pairs that share a bucket and pass pruning."""
    for tiles in align_batches_to_groups(batches, _TILE_KEY):
        signatures = flatten(tiles["signature"])[0].view("<u2").reshape(len(tiles), -1)
        nodes, node_indices = np.unique(tiles["node"].to_numpy(), return_inverse=True)
        roots = np.arange(len(nodes))
        for left, right in _iter_pair_chunks(tiles):
            row_roots = roots[node_indices]
            unmerged = row_roots[left] != row_roots[right]
            left, right = similarity.prune(signatures, left[unmerged], right[unmerged])
            _union_pairs(roots, node_indices[left], node_indices[right])
        has_parent = roots != np.arange(len(nodes))
        yield [nodes[has_parent], nodes[roots[has_parent]]]


def _verify_clusters(batches: Batches, similarity: Similarity) -> Iterator[list]:
    """Verify each tile's pairs and yield the matched nodes, their roots and document link counts."""
    for tiles in align_batches_to_groups(slice_batches(batches), _TILE_KEY):
        sets = similarity.shingle_sets(tiles["text"])
        signatures = similarity.signatures(sets)
        left, right = np.hstack(
            [similarity.prune(signatures, *chunk) for chunk in _iter_pair_chunks(tiles)]
        )
        is_match = np.zeros(len(left), bool)
        for start, end in pairwise([*find_group_starts(tiles, _TILE_KEY), len(tiles)]):
            pairs = slice(*np.searchsorted(left, [start, end]))
            is_match[pairs] = similarity.verify(
                sets[start:end], left[pairs] - start, right[pairs] - start
            )
        left, right = left[is_match], right[is_match]

        nodes, copies = tiles["node"].to_numpy(), tiles["copies"].to_numpy()
        roots, n_links = np.arange(len(tiles)), np.zeros(len(tiles), np.int64)
        _union_pairs(roots, left, right)
        np.add.at(n_links, left, copies[right])
        np.add.at(n_links, right, copies[left])
        yield [column[n_links > 0] for column in (nodes, nodes[roots], n_links)]


def _find_components(forest: DataFrame) -> DataFrame:
    """Label each ``node`` in the (``node``, ``root``) edges with its connected ``component``."""
    links = forest.filter("node <> root").selectExpr(
        "least(node, root) a", "greatest(node, root) b"
    )
    edges = store(
        links.distinct().selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
    )
    return store(connected_components(edges))


def _assign_lsh_buckets(nodes: DataFrame, similarity: Similarity) -> DataFrame:
    """Explode each node into one row per signature band, with the band's bucket as ``group``."""
    band_bytes = 2 * VALUES_PER_BAND
    bands = [
        f"xxhash64({start}, substring(signature, {start + 1}, {band_bytes}))"
        for start in range(0, 2 * similarity.n_values, band_bytes)
    ]
    return nodes.withColumn("group", expr(f"explode(array({', '.join(bands)}))"))


def _join_texts(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    return texts.join(nodes, "key").dropDuplicates(["key"])


def _find_cliques_and_prefixes(
    texts: DataFrame, nodes: DataFrame, buckets: DataFrame, similarity: Similarity
) -> tuple[DataFrame, DataFrame]:
    """Find the cliques and prefixes used to avoid all-pairs comparison in skewed buckets.

    A node's ``crowd`` is the minimum node id across the skewed buckets it belongs to.
    """
    skewed_buckets = buckets.filter("is_crowded")
    if skewed_buckets.isEmpty():
        empty_cliques = nodes.selectExpr(
            "node", "node AS clique", "0L AS n_links"
        ).limit(0)
        return empty_cliques, nodes.sparkSession.createDataFrame(
            [], PREFIX_SCHEMA
        ).limit(0)
    skewed_nodes = store(
        _assign_lsh_buckets(nodes, similarity)
        .join(prepare_lookup(skewed_buckets), "group")
        .groupBy("node", "key", "copies")
        .agg(F.min("least").alias("crowd"))
    )
    groups = store(_join_texts(broadcast_if_small(skewed_nodes), texts))
    centres = find_centres(groups, similarity)
    result = find_cliques(groups, centres, similarity), find_prefixes(
        groups, centres, similarity
    )
    release(skewed_nodes, groups, centres)
    return result


def _find_candidates(
    nodes: DataFrame,
    buckets: DataFrame,
    node_cliques: DataFrame,
    prefixes: DataFrame,
    similarity: Similarity,
) -> DataFrame:
    outliers = broadcast_if_small(prefixes.filter("stands_out").drop("prefix"))
    annotated = nodes.join(node_cliques, "node", "left").join(outliers, "node", "left")
    bucketed = (
        _assign_lsh_buckets(annotated, similarity)
        .join(buckets.hint("shuffle_hash"), "group")
        .filter("stands_out IS NULL OR NOT is_crowded")
    )
    members = store(
        bucketed.select("group", "node", "clique").union(
            assign_prefix_buckets(prefixes)
        )
    )
    blocks = _assign_blocks(members, lit(1 / BUCKET_BLOCK_NODES))
    return map_batches(
        _tiles(blocks.join(nodes.select("node", "signature"), "node")),
        partial(_connect_candidates, similarity=similarity),
        "node BIGINT, root BIGINT",
    )


def _build_similarity_forest(
    texts: DataFrame, nodes: DataFrame, similarity: Similarity
) -> DataFrame:
    """Build a (``node``, ``root``) forest spanning all links, with ``n_links`` to sum per node."""
    buckets = store(
        _assign_lsh_buckets(nodes, similarity)
        .groupBy("group")
        .agg(count("*").alias("n_nodes"), F.min("node").alias("least"))
        .filter("n_nodes > 1")
        .select(
            "group",
            "least",
            (col("n_nodes") > CROWDED_BUCKET_NODES).alias("is_crowded"),
        )
    )
    cliques, prefixes = _find_cliques_and_prefixes(texts, nodes, buckets, similarity)
    node_cliques = broadcast_if_small(cliques.select("node", "clique"))
    candidates = _find_candidates(nodes, buckets, node_cliques, prefixes, similarity)
    clusters = _find_components(candidates.union(node_cliques))

    clustered = clusters.toDF("node", "group").join(node_cliques, "node", "left")
    members = store(nodes.drop("signature", "digest").join(clustered, "node"))
    load = greatest(
        lit(1 / CLUSTER_BLOCK_NODES), col("n_shingles") / CLUSTER_BLOCK_SHINGLES
    )
    verified = map_batches(
        _tiles(_join_texts(_assign_blocks(members, load).hint("shuffle_hash"), texts)),
        partial(_verify_clusters, similarity=similarity),
        "node BIGINT, root BIGINT, n_links BIGINT",
    )
    return store(verified.union(cliques))


def cluster_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` and ``n_links`` (the number of other similar rows) per row.

    A cluster is a connected component of the similarity graph, and its ``class_id`` is its minimum
    ``doc_id``. ``class_key`` is that representative row's :func:`row_key`, and ``key`` is the row's
    own. A text shorter than one shingle matches only texts with the same words, so null and empty
    texts form one cluster. Duplicate rows match each other, and ``class_id`` is null only if every
    id in the cluster is null. Other columns are ignored, and empty input returns no rows.
    """
    texts = docs.select(row_key(docs).alias("key"), clean_text_column(docs))
    schema = f"key {ROW_KEY}, digest BINARY, n_shingles BIGINT, signature BINARY"
    sketches = store(
        map_batches(texts, partial(_compute_signatures, similarity=similarity), schema)
    )
    min_key = expr("min(struct(key.doc_id IS NULL, key)).key")
    nodes = store(
        sketches.groupBy("digest", "n_shingles", "signature")
        .agg(count("*").alias("copies"), min_key.alias("key"))
        .withColumn("node", monotonically_increasing_id())
    )
    links = _build_similarity_forest(texts, nodes, similarity)

    node_components = store(
        nodes.join(_find_components(links), "node", "left")
        .join(
            links.groupBy("node").agg(F.sum("n_links").alias("n_links")), "node", "left"
        )
        .selectExpr(
            "digest",
            "key",
            "coalesce(component, node) AS component",
            "coalesce(n_links, 0) + copies - 1 AS n_links",
        )
    )
    cluster_keys = store(
        node_components.groupBy("component").agg(min_key.alias("class_key"))
    )
    clusters = store(
        sketches.join(
            node_components.drop("key").join(cluster_keys, "component"), "digest"
        ).selectExpr(
            "key.doc_id", "class_key.doc_id AS class_id", "n_links", "key", "class_key"
        )
    )
    release(sketches, nodes, links, node_components, cluster_keys)
    return clusters


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the representative row of each :func:`cluster_near_duplicates` cluster.

    All columns are preserved. If several rows share that id and text, an arbitrary one is kept.
    """
    representatives = cluster_near_duplicates(docs, similarity).filter(
        "key = class_key"
    )
    keys = store(representatives.select("key").distinct()).hint("shuffle_hash")
    keyed_docs = docs.select(row_key(docs).alias("key"), struct("*").alias("row"))
    return (
        keyed_docs.join(keys, "key", "left_semi")
        .dropDuplicates(["key"])
        .select("row.*")
    )
