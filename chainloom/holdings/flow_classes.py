"""Transfer classification by flow type and initiator, to distinguish deposits from trades."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, collect_set, expr, lower, when

from chainloom.dex.events import LAYOUTS, filter_event_logs
from chainloom.dex.swaps import resolve_signers
from chainloom.functions import words
from chainloom.functions.chain import LOG_KEY, ZERO_ADDRESS, is_live

SWAP_EVENTS = [LAYOUTS[name] for name in ("Swap", "PairSwap")]
LIQUIDITY_EVENTS = [LAYOUTS[name] for name in ("Mint", "Burn", "Collect")]

_FLOW_CLASS = f"""CASE
    WHEN from_address = '{ZERO_ADDRESS}' THEN 'mint'
    WHEN to_address = '{ZERO_ADDRESS}' THEN 'burn'
    WHEN from_address = to_address THEN 'self'
    WHEN arrays_overlap(swapped_in, array(from_address, to_address)) THEN 'swap'
    WHEN arrays_overlap(provided_in, array(from_address, to_address)) THEN 'liquidity'
    WHEN has_swap THEN 'routing'
    ELSE 'external'
END"""

_INITIATED_BY = """CASE
    WHEN initiator IS NULL THEN 'unknown'
    WHEN initiator = from_address THEN 'sender'
    WHEN initiator = to_address THEN 'recipient'
    ELSE 'third_party'
END"""


def _collect_transaction_venues(logs: DataFrame) -> DataFrame:
    """Collect the venues used by each transaction. The gas limit bounds the size of these sets."""
    is_swap = words.topic(0).isin([layout.topic0 for layout in SWAP_EVENTS])
    return (
        filter_event_logs(logs, SWAP_EVENTS + LIQUIDITY_EVENTS)
        .groupBy("transaction_hash")
        .agg(
            collect_set(when(is_swap, lower("address"))).alias("swapped_in"),
            collect_set(when(~is_swap, lower("address"))).alias("provided_in"),
            bool_or(is_swap).alias("has_swap"),
        )
    )


def classify_transfers(
    transfers: DataFrame, logs: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Add ``flow_class`` and ``initiated_by`` to transfers of any token, excluding reorged rows.

    A transfer is ``swap`` or ``liquidity`` if its sender or recipient is a venue that emitted such
    an event in the same transaction, and ``routing`` if it only shares a transaction with a swap.
    Each of the three inputs is shuffled once, by transaction hash.
    """
    live_transfers = transfers.filter(is_live()).selectExpr(
        *LOG_KEY,
        "block_timestamp",
        "lower(address) AS token_address",
        "lower(from_address) AS from_address",
        "lower(to_address) AS to_address",
        "quantity",
    )
    return (
        live_transfers.repartition("transaction_hash")
        .distinct()
        .join(_collect_transaction_venues(logs), "transaction_hash", "left")
        .join(resolve_signers(transactions), "transaction_hash", "left")
        .withColumns(
            {"flow_class": expr(_FLOW_CLASS), "initiated_by": expr(_INITIATED_BY)}
        )
        .select(*live_transfers.columns, "flow_class", "initiator", "initiated_by")
    )
