"""Signer lookup for small sets of swaps without a full scan of the transactions table.

A transaction almost always has the same block timestamp as its swap, so the swap dates are searched
first. This isn't guaranteed, so unmatched swaps are looked up in a sorted hash-to-date index.
"""

from collections.abc import Callable, Collection
from datetime import date
from functools import reduce
from itertools import batched
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from chainloom.dex.swaps import resolve_event_signers
from chainloom.functions.times import utc_date
from chainloom.sources.scratch import materialize
from chainloom.sources.window import get_distinct_days

INDEX_KEY = "hash_key"

# Maximum number of keys to push down to the Parquet reader for page skipping.
# Above this limit, the keys are joined against the full index instead.
MAX_PUSHED_KEYS = 500

# Spark pushes down longer IN lists as a single predicate, which prevents page skipping.
_KEYS_PER_LIST = 10


def build_index_entries(transactions: DataFrame) -> DataFrame:
    """Map a 64-bit hash of each transaction to its ``day``. Store sorted by ``INDEX_KEY``."""
    key = xxhash64("transaction_hash").alias(INDEX_KEY)
    return transactions.select(key, utc_date("block_timestamp").alias("day"))


def search_signers(
    swaps: DataFrame,
    read_transactions: Callable[[Collection[date]], DataFrame],
    read_index: Callable[[], DataFrame],
) -> DataFrame:
    """Find signers for the stored ``swaps`` table, even if a transaction has a different date."""
    swap_days = get_distinct_days(swaps)
    signers = materialize(resolve_event_signers(swaps, read_transactions(swap_days)))
    unmatched = build_index_entries(
        swaps.join(signers, "transaction_hash", "left_anti")
    ).select(INDEX_KEY)
    keys = [key for (key,) in unmatched.limit(MAX_PUSHED_KEYS + 1).collect()]
    if not keys:
        return signers
    if len(keys) > MAX_PUSHED_KEYS:
        entries = read_index().join(unmatched, INDEX_KEY, "left_semi")
    else:
        predicates = (
            col(INDEX_KEY).isin(*batch) for batch in batched(keys, _KEYS_PER_LIST)
        )
        entries = read_index().filter(reduce(or_, predicates))
    other_days = {
        day for (day,) in entries.select("day").distinct().collect()
    } - swap_days
    return (
        signers.union(resolve_event_signers(swaps, read_transactions(other_days)))
        if other_days
        else signers
    )
