"""An incrementally merged swap table for logs and transactions that arrive separately.

Overwriting a lookback window misses transactions that arrive after it. Merging on ``swap_id`` has
no such limit. New swaps are appended, and a partition is rewritten only to fill in missing signers.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, isnull, lit

from chainloom.dex.signer_search import INDEX_KEY, build_index_entries, search_signers
from chainloom.dex.swaps import (
    SWAP_COLUMNS,
    parse_swaps,
    resolve_signers,
    join_signers,
    filter_swap_logs,
)
from chainloom.functions.chain import LOG_KEY
from chainloom.settings import FLOOR
from chainloom.sources.layers import MergeOnReadTable
from chainloom.sources.scratch import materialize, scratch_scope
from chainloom.sources.tables import DatePartitionedTable
from chainloom.sources.window import DateWindow, get_distinct_days

MERGED_COLUMNS = [*SWAP_COLUMNS, "inserted_in", "updated_in"]
TRANSACTION_COLUMNS = [
    "transaction_hash",
    "block_timestamp",
    "from_address",
    "to_address",
]


def _get_unmatched_swaps(swaps: DataFrame) -> DataFrame:
    return swaps.filter(isnull("initiator")).select(
        "transaction_hash", "block_timestamp"
    )


class MergedSwaps:
    """The decoded swaps from all batches merged so far.

    Swaps are joined to transactions on hash alone, but each batch reads only the relevant date
    partitions. An index locates earlier transactions, and a small table tracks the swaps whose
    transactions have not arrived yet.
    """

    def __init__(
        self, spark: SparkSession, folder: str, pools: DataFrame, floor: date = FLOOR
    ) -> None:
        self.table = DatePartitionedTable(spark, f"{folder}/swaps", ["pool_address"])
        self._transactions = DatePartitionedTable(
            spark, f"{folder}/transactions", ["transaction_hash"]
        )
        self._index = MergeOnReadTable(
            spark, f"{folder}/index", DataFrame.distinct, [INDEX_KEY]
        )
        self._unsigned = DatePartitionedTable(spark, f"{folder}/unsigned")
        self.appended_tables = [self.table, self._transactions, self._unsigned]
        self._pools = pools
        self._window = DateWindow(floor)

    def merge(self, logs: DataFrame, transactions: DataFrame, batch_id: int) -> None:
        """Insert the batch's new swaps and fill in signers from its late-arriving transactions.

        ``inserted_in`` and ``updated_in`` record the batch ID. The merge is idempotent.
        """
        transactions = self._window.apply(transactions).select(TRANSACTION_COLUMNS)
        with scratch_scope():
            self._index.add(build_index_entries(transactions))
            self._transactions.insert_missing(transactions, ["transaction_hash"])
            if self.table.exists:
                self._sign_waiting(transactions, batch_id)
            self._insert(
                filter_swap_logs(self._window.apply(logs), self._pools), batch_id
            )

    def _sign_waiting(self, transactions: DataFrame, batch_id: int) -> None:
        days = get_distinct_days(
            self._unsigned.read().join(transactions, "transaction_hash", "left_semi")
        )
        if not days:
            return
        unmatched = self.table.read_partitions(days).filter(isnull("initiator"))
        joined = join_signers(
            unmatched.drop("initiator", "tx_to"), resolve_signers(transactions)
        )
        updated = joined.filter(isnotnull("initiator")).withColumn(
            "updated_in", lit(batch_id)
        )
        self.table.upsert(updated.select(MERGED_COLUMNS), ["swap_id"])
        self._unsigned.replace_only(
            _get_unmatched_swaps(self.table.read_partitions(days)), days
        )

    def _insert(self, logs: DataFrame, batch_id: int) -> None:
        new_swaps = materialize(parse_swaps(self.table.missing(logs, LOG_KEY)))
        signers = search_signers(
            new_swaps, self._transactions.read_partitions, self._index.layers
        )
        joined = join_signers(new_swaps, signers).withColumns(
            {"inserted_in": lit(batch_id), "updated_in": lit(None).cast("int")}
        )
        # Record unmatched swaps first so that a crash between the writes can't leave any untracked.
        self._unsigned.append(_get_unmatched_swaps(joined))
        self.table.append(joined.select(MERGED_COLUMNS))
