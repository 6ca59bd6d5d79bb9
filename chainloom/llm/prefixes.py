"""Prefix filtering to skip pairs that share only boilerplate, without losing any matches.

A shared licence or footer puts otherwise different texts in the same LSH buckets. Under any global
shingle ordering, however, two matching sets must share a shingle within a short prefix of each
(Chaudhuri, Ganti and Kaushik, 2006). Here, shingles from the centres of skewed groups sort last. A
text whose prefix contains none of them is an outlier (``stands_out``). It can be removed from the
skewed buckets, because its prefix buckets cover all of its matches from those buckets.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, explode, expr

from chainloom.llm.batches import Batches, map_batches, slice_batches
from chainloom.llm.cliques import iter_shingles_and_centres
from chainloom.llm.frames import store
from chainloom.llm.minhash import Similarity
from chainloom.operators.placement import broadcast_if_small

# Broadcast at most this many shingles, largest groups first. Other groups stay in their buckets.
COMMON_SHINGLES = 1 << 21

PREFIX_SCHEMA = "node BIGINT, stands_out BOOLEAN, prefix ARRAY<BIGINT>"

# Inliers are already compared in the skewed buckets, so treat them as one clique here.
_INLIER_CLIQUE = -1


def _not_in_sorted(shingles: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return a mask of the shingles that are not in the sorted ``reference`` array."""
    return reference.searchsorted(shingles) == reference.searchsorted(shingles, "right")


def _compute_prefixes(
    batches: Batches, similarity: Similarity, common: Broadcast
) -> Iterator[list]:
    for batch in slice_batches(batches):
        is_outlier, prefixes = [], []
        for shingles, centre in iter_shingles_and_centres(batch, similarity):
            rare = shingles[_not_in_sorted(shingles, common.value)]
            prefix_len = (
                len(shingles) - ceil(similarity.exact_threshold * len(shingles)) + 1
            )
            is_outlier.append(
                len(rare) >= prefix_len and bool(_not_in_sorted(rare, centre).all())
            )
            prefixes.append(rare[:prefix_len].view(np.int64))
        yield [batch["node"], is_outlier, prefixes]


def find_prefixes(
    groups: DataFrame, centres: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return each ``node`` with its ``stands_out`` flag and the rare shingles of its ``prefix``."""
    ranked = (
        centres.select(explode("centre").alias("shingle"), "n_nodes")
        .groupBy("shingle")
        .agg(F.sum("n_nodes").alias("n_nodes"))
        .orderBy(desc("n_nodes"), "shingle")
    )
    shingles = (
        ranked.limit(COMMON_SHINGLES).select("shingle").toArrow()["shingle"].to_numpy()
    )
    common = groups.sparkSession.sparkContext.broadcast(
        np.sort(shingles.view(np.uint64))
    )
    prefix_fn = partial(_compute_prefixes, similarity=similarity, common=common)
    return store(
        map_batches(
            groups.join(broadcast_if_small(centres), "crowd"), prefix_fn, PREFIX_SCHEMA
        )
    )


def assign_prefix_buckets(prefixes: DataFrame) -> DataFrame:
    """Return ``group``, ``node`` and ``clique`` for each prefix shingle shared with an outlier."""
    entries = prefixes.select(explode("prefix").alias("group"), "node", "stands_out")
    buckets = entries.groupBy("group").agg(
        expr("count(*) > 1 AND any(stands_out) AS is_needed")
    )
    candidate_buckets = broadcast_if_small(store(buckets.filter("is_needed")))
    return entries.join(candidate_buckets, "group", "left_semi").selectExpr(
        "group", "node", f"IF(stands_out, NULL, {_INLIER_CLIQUE}L) AS clique"
    )
