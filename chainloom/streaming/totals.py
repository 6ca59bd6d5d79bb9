"""Incremental streaming aggregations: token balances and rolling order-flow features."""

from abc import abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, window

from chainloom.functions import exact
from chainloom.functions.chain import LOG_KEY, sum_or_zero, to_whole_tokens
from chainloom.holdings.transfers import (
    HOLDING_KEY,
    get_listed_transfers,
    build_transfer_legs,
)
from chainloom.sources.layers import MergeOnReadTable
from chainloom.sources.tables import DatePartitionedTable
from chainloom.streaming.job import StreamJob


class TotalsStream(StreamJob):
    """Maintains running totals per group, counting each event exactly once.

    Each event is stored with the id of the first batch that contains it. A batch aggregates only
    the events with its own id, so duplicates are ignored. Its partial aggregates are committed as a
    merge-on-read layer under that id, so replaying a batch after a failure is idempotent.
    """

    def __init__(
        self,
        folder: str,
        events: DatePartitionedTable,
        event_key: Sequence[str],
        group_key: Sequence[str],
    ) -> None:
        super().__init__(events.spark, folder, [events])
        self._events = events
        self._event_key = event_key
        self._totals = MergeOnReadTable(
            self.spark,
            f"{folder}/totals",
            fold=lambda layers: layers.groupBy(*group_key).agg(*self._combine()),
            cluster_by=group_key,
        )

    @abstractmethod
    def _select(self, batch_df: DataFrame) -> DataFrame:
        """Select the events and columns to aggregate from a batch."""

    @abstractmethod
    def _summarize(self, events: DataFrame) -> DataFrame:
        """Aggregate ``events`` into one row per group."""

    @abstractmethod
    def _combine(self) -> list[Column]:
        """Return the expressions that merge partial aggregates."""

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        current_id = lit(batch_id).cast("long")
        events = self._select(batch_df).withColumn("batch_id", current_id)
        self._events.insert_missing(events, self._event_key)
        new_df = self._events.read_partitions_of(batch_df).filter(
            col("batch_id") == current_id
        )
        self._totals.add(self._summarize(new_df), batch_id)


class BalanceStream(TotalsStream):
    """Maintains the current balance per address and listed token from a stream of transfers."""

    def __init__(self, spark: SparkSession, folder: str, tokens: DataFrame) -> None:
        super().__init__(
            folder,
            DatePartitionedTable(spark, f"{folder}/transfers"),
            LOG_KEY,
            HOLDING_KEY,
        )
        self._tokens = tokens

    def _select(self, batch_df: DataFrame) -> DataFrame:
        return get_listed_transfers(batch_df, self._tokens)

    def _summarize(self, events: DataFrame) -> DataFrame:
        return (
            build_transfer_legs(events)
            .groupBy(HOLDING_KEY)
            .agg(
                exact.widened_sum("delta_raw").alias("total"),
                F.max("decimals").alias("decimals"),
                count("*").alias("n_legs"),
                F.max("block_timestamp").alias("last_transfer_at"),
            )
        )

    def _combine(self) -> list[Column]:
        return [
            exact.wide_sum("total").alias("total"),
            F.max("decimals").alias("decimals"),
            F.sum("n_legs").alias("n_legs"),
            F.max("last_transfer_at").alias("last_transfer_at"),
        ]

    def read(self) -> DataFrame:
        totals = self._totals.read().withColumn("balance_raw", exact.narrow("total"))
        balance = to_whole_tokens("balance_raw").alias("balance")
        return totals.select(
            *HOLDING_KEY, "balance_raw", balance, "n_legs", "last_transfer_at"
        )


class BookFeatureStream(TotalsStream):
    """Aggregates order placements, cancellations and fills per account over sliding windows."""

    _GROUP = ("window_start", "address")
    _COUNTS = {
        "n_placed": "kind = 'place'",
        "n_cancelled": "kind = 'cancel'",
        "n_fills": "kind = 'fill'",
        "n_buys_placed": "kind = 'place' AND side = 'buy'",
    }

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        length: str = "1 hour",
        slide: str = "15 minutes",
    ) -> None:
        events = DatePartitionedTable(
            spark, f"{folder}/events", time_column="event_time"
        )
        super().__init__(folder, events, ["event_id"], self._GROUP)
        self._window = window("event_time", length, slide)

    def _select(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.filter("kind IN ('place', 'cancel', 'fill')").selectExpr(
            "event_id",
            "event_time",
            "lower(address) AS address",
            "kind",
            "side",
            "IF(kind = 'fill', double(price * size), NULL) AS filled_usd",
        )

    def _summarize(self, events: DataFrame) -> DataFrame:
        counts = (
            expr(f"count_if({cond}) AS {name}") for name, cond in self._COUNTS.items()
        )
        return (
            events.withColumn("window_start", self._window["start"])
            .groupBy(*self._GROUP)
            .agg(*counts, sum_or_zero("filled_usd").alias("filled_usd"))
        )

    def _combine(self) -> list[Column]:
        return [F.sum(name).alias(name) for name in (*self._COUNTS, "filled_usd")]

    def read(self) -> DataFrame:
        return self._totals.read().selectExpr(
            "address",
            "window_start",
            "n_placed",
            "n_cancelled",
            "n_fills",
            "filled_usd",
            "try_divide(n_cancelled, n_placed) AS cancel_ratio",
            "try_divide(n_buys_placed, n_placed) AS buy_share",
        )
