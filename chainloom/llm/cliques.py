"""Find cliques in groups of candidate near-duplicates without pairwise comparisons.

Jaccard distance is a metric, so by the triangle inequality two texts match if both are within half
the distance threshold of a common centre. Checking this takes one exact comparison per text. Any
set is a valid centre; the shingles found in most texts of a small sample work well.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, lit, min_by, pmod, xxhash64

from chainloom.llm.batches import Batches, map_batches, slice_batches
from chainloom.llm.frames import store
from chainloom.llm.minhash import Similarity
from chainloom.operators.placement import broadcast_if_small

CENTRE_SAMPLE = 15


def _compute_centres(batches: Batches, similarity: Similarity) -> Iterator[list]:
    for batch in batches:
        centres = []
        for sample in batch["texts"]:
            shingle_sets = similarity.shingle_sets(sample.values)
            shingles, doc_freqs = np.unique(
                np.concatenate(shingle_sets), return_counts=True
            )
            centres.append(shingles[2 * doc_freqs > len(shingle_sets)].view(np.int64))
        yield [batch["crowd"], batch["n_nodes"], centres]


def find_centres(candidates_df: DataFrame, similarity: Similarity) -> DataFrame:
    """Return ``n_nodes`` and the ``centre`` shingles for each candidate group (``crowd``).

    ``candidates_df`` must be materialised, with columns ``crowd``, ``node``, ``text`` and
    ``copies`` (the number of copies of the text).
    """
    samples_df = (
        candidates_df.groupBy("crowd", pmod(xxhash64("text"), lit(CENTRE_SAMPLE)))
        .agg(
            min_by("text", xxhash64("text")).alias("text"), count("*").alias("n_nodes")
        )
        .groupBy("crowd")
        .agg(collect_list("text").alias("texts"), F.sum("n_nodes").alias("n_nodes"))
    )
    schema = "crowd BIGINT, n_nodes BIGINT, centre ARRAY<BIGINT>"
    return store(
        map_batches(
            samples_df, partial(_compute_centres, similarity=similarity), schema
        )
    )


def iter_shingles_and_centres(
    batch: pa.RecordBatch, similarity: Similarity
) -> Iterator[tuple]:
    """Iterate over the sorted shingles of each row's ``text`` and ``centre``, as pairs."""
    centres = (centre.values.to_numpy().view(np.uint64) for centre in batch["centre"])
    return zip(similarity.shingle_sets(batch["text"]), centres)


def _check_near_centre(batches: Batches, similarity: Similarity) -> Iterator[list]:
    min_jaccard = (1 + similarity.exact_threshold) / 2
    for batch in slice_batches(batches):
        is_near = []
        for shingles, centre in iter_shingles_and_centres(batch, similarity):
            n_common = len(np.intersect1d(shingles, centre, assume_unique=True))
            is_near.append(
                n_common >= min_jaccard * (len(shingles) + len(centre) - n_common)
            )
        yield batch.select(["node", "crowd", "copies"]).filter(is_near).columns


def find_cliques(
    candidates_df: DataFrame, centres_df: DataFrame, similarity: Similarity
) -> DataFrame:
    """Assign each ``node`` near its group's centre to a ``clique``.

    The clique id is its smallest node id. ``n_links`` counts the node's links within the clique.
    """
    members_df = store(
        map_batches(
            candidates_df.join(broadcast_if_small(centres_df), "crowd"),
            partial(_check_near_centre, similarity=similarity),
            "node BIGINT, crowd BIGINT, copies BIGINT",
        )
    )
    cliques_df = members_df.groupBy("crowd").agg(
        F.min("node").alias("clique"), F.sum("copies").alias("n")
    )
    assigned_df = members_df.join(broadcast_if_small(store(cliques_df)), "crowd")
    return assigned_df.selectExpr("node", "clique", "n - copies AS n_links")
