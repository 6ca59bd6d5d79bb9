"""Shared conventions for chain data: unique keys, ordering, reorgs and token units."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, struct

# Unique key of a log or token transfer; rows with the same key are duplicates.
LOG_KEY = ["transaction_hash", "log_index"]

# Sort columns that define a total chronological order for logs and transfers.
CHAIN_ORDER = ["block_timestamp", "block_number", "log_index", "transaction_hash"]

# Transfers from this address mint tokens, and transfers to it burn them.
ZERO_ADDRESS = "0x" + "0" * 40


def chain_position() -> Column:
    """Return a row's chain position as a sortable struct for ``min_by`` and ``max_by``."""
    return struct(*CHAIN_ORDER)


def is_live() -> Column:
    """Return true unless the row's block was removed by a chain reorg."""
    return expr("removed IS NOT TRUE")


def to_whole_tokens(
    raw_units: Column | str, decimals: Column | str = "decimals"
) -> Column:
    """Convert a raw amount to token units by dividing by ``10^decimals``."""
    raw_amount = col(raw_units) if isinstance(raw_units, str) else raw_units
    return raw_amount.cast("double") / F.pow(10.0, decimals)


def sum_or_zero(value: Column | str) -> Column:
    """Sum the non-null values in a group, returning 0 if there are none."""
    return coalesce(F.sum(value), lit(0))
