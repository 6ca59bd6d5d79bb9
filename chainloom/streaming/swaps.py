"""Streaming jobs that decode swaps and build minute bars from live feeds."""

from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from chainloom.dex import bars, swaps, trades
from chainloom.dex.signer_search import INDEX_KEY, build_index_entries, search_signers
from chainloom.functions.times import MINUTE
from chainloom.operators.placement import broadcast_if_small
from chainloom.plans.swap_merge import TRANSACTION_COLUMNS, MergedSwaps
from chainloom.settings import FLOOR
from chainloom.sources.scratch import materialize
from chainloom.sources.tables import DatePartitionedTable, HashPartitionedTable
from chainloom.sources.window import DateWindow, on_days
from chainloom.streaming.job import StreamJob


def union_logs_and_transactions(logs: DataFrame, transactions: DataFrame) -> DataFrame:
    """Union both streams into a single :class:`SwapStream` input so that they advance together."""
    tx_df = transactions.select(*TRANSACTION_COLUMNS, lit(False).alias("is_log"))
    return logs.withColumn("is_log", lit(True)).unionByName(
        tx_df, allowMissingColumns=True
    )


class SwapStream(StreamJob):
    """Writes each swap when its log arrives and sets the signer when its transaction arrives."""

    def __init__(
        self, spark: SparkSession, folder: str, pools: DataFrame, floor: date = FLOOR
    ) -> None:
        self._swaps = MergedSwaps(spark, folder, pools, floor)
        super().__init__(spark, folder, self._swaps.appended_tables)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._swaps.merge(
            batch_df.filter("is_log"), batch_df.filter("NOT is_log"), batch_id
        )

    def read(self) -> DataFrame:
        return self._swaps.table.read().select(swaps.SWAP_COLUMNS)


class MinuteBarStream(StreamJob):
    """Builds minute bars from a log stream and a static transactions table.

    Distinct trader counts are not additive, so price observations are stored and each bar affected
    by a batch is recomputed in full. This also orders late-arriving swaps correctly. A batch reads
    transactions for its own dates and falls back to an index that is built once, on first use.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        transactions: DataFrame,
        pools: DataFrame,
        floor: date = FLOOR,
    ) -> None:
        self._window = DateWindow(floor)
        self._transactions = self._window.apply(transactions)
        self._pools = pools
        self._prices = DatePartitionedTable(
            spark, f"{folder}/prices", ["block_timestamp"]
        )
        self._bars = DatePartitionedTable(spark, f"{folder}/bars", ["pool_address"])
        super().__init__(spark, folder, [self._prices])

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        logs = swaps.filter_swap_logs(self._window.apply(batch_df), self._pools)
        signers = search_signers(
            logs, partial(on_days, self._transactions), lambda: self._index
        )
        decoded_swaps = swaps.join_signers(swaps.parse_swaps(logs), signers)
        prices = materialize(trades.prices(trades.trades(decoded_swaps, self._pools)))
        self._prices.insert_missing(prices, ["swap_id"])

        minute = MINUTE.number("block_timestamp").alias("minute")
        affected_bar_keys = broadcast_if_small(
            prices.select("pool_address", minute).distinct()
        )
        affected_prices = (
            self._prices.read_partitions_of(prices)
            .select("*", minute)
            .join(affected_bar_keys, affected_bar_keys.columns, "left_semi")
        )
        self._bars.upsert(bars.minute_bars(affected_prices), ["bar_id"])

    @cached_property
    def _index(self) -> DataFrame:
        index = HashPartitionedTable(
            self.spark, f"{self.folder}/index", [INDEX_KEY], shards=1
        )
        entries = build_index_entries(self._transactions).repartitionByRange(INDEX_KEY)
        index.replace(entries, rebalance=False)
        return index.read()

    def read(self) -> DataFrame:
        return self._bars.read()
