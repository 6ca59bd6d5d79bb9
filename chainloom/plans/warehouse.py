"""The nine stored model tables: their stages, inputs, layout, descriptions and data tests."""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime
from functools import reduce
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from chainloom.dex.listings import build_listed_pools, normalize_token_whitelist
from chainloom.dex.trades import POOL_DEX
from chainloom.functions.times import utc_date
from chainloom.quality.checks import TableChecks, run_checks
from chainloom.session import map_concurrently
from chainloom.settings import FLOOR
from chainloom.sources.extract import Extract
from chainloom.sources.journal import Journal, Record
from chainloom.sources.scratch import new_scratch_path
from chainloom.sources.seeds import SEED_KEYS
from chainloom.sources.tables import DatePartitionedTable, HashPartitionedTable
from chainloom.sources.window import DateWindow

AUDIT_COLUMN = "inserted_at"

STAGES = ("bronze", "silver", "gold")

_DESCRIPTIONS = json.loads(
    resources.files(__package__).joinpath("descriptions.json").read_text()
)


@dataclass(frozen=True)
class ModelTable:
    """Storage layout and data tests for one model. All models are partitioned by UTC date."""

    stage: str
    cluster_by: list[str]
    checks: TableChecks
    inputs: Sequence[str] = ()
    """The upstream model tables this model is built from."""
    is_cumulative: bool = False
    """Whether each day depends on all earlier days, so the table always needs a full rebuild."""


def _build_checks(
    not_null: str, unique: str = "", **accepted_values: list[str]
) -> TableChecks:
    return TableChecks(
        ["block_timestamp", *not_null.split()], unique.split(), accepted_values
    )


MODEL_TABLES = {
    "decode_swaps": ModelTable(
        stage="bronze",
        cluster_by=["pool_address"],
        checks=_build_checks(
            not_null="swap_id pool_address initiator sender", unique="swap_id"
        ),
    ),
    "balance_deltas": ModelTable(
        stage="bronze",
        inputs=["decode_swaps"],
        cluster_by=["address", "token_address"],
        checks=_build_checks(not_null="address token_address n_transfers"),
    ),
    "trades": ModelTable(
        stage="silver",
        inputs=["decode_swaps"],
        cluster_by=["pool_address"],
        checks=_build_checks(
            not_null="swap_id dex pool_address fee_tier trader amount_in amount_out",
            unique="swap_id",
            dex=[POOL_DEX],
        ),
    ),
    "prices": ModelTable(
        stage="silver",
        inputs=["trades"],
        cluster_by=["pool_address"],
        checks=_build_checks(
            not_null="swap_id pool_address token1_per_token0", unique="swap_id"
        ),
    ),
    "bars_1min": ModelTable(
        stage="silver",
        inputs=["prices"],
        cluster_by=["pool_address"],
        checks=_build_checks(not_null="bar_id pool_address n_swaps", unique="bar_id"),
    ),
    "bars_1h": ModelTable(
        stage="silver",
        inputs=["prices"],
        cluster_by=["pool_address"],
        checks=_build_checks(not_null="bar_id pool_address", unique="bar_id"),
    ),
    "token_prices_1h": ModelTable(
        stage="silver",
        inputs=["bars_1h"],
        cluster_by=["token_address"],
        checks=_build_checks(not_null="token_address price_usd"),
    ),
    "balances": ModelTable(
        stage="silver",
        inputs=["balance_deltas", "token_prices_1h"],
        is_cumulative=True,
        cluster_by=["address"],
        checks=_build_checks(
            not_null="balance_id address token_address", unique="balance_id"
        ),
    ),
    "smart_traders": ModelTable(
        stage="gold",
        inputs=["balances", "token_prices_1h"],
        cluster_by=["address"],
        checks=_build_checks(
            not_null="trader_hour_id address n_obs", unique="trader_hour_id"
        ),
    ),
}

MODEL_CHECKS = {name: model.checks for name, model in MODEL_TABLES.items()}


def selected_tables(selector: str) -> set[str]:
    """Resolve a selector to tables. ``+name`` adds all upstream ones, ``name+`` all downstream."""
    name = selector.strip("+")
    if name not in MODEL_TABLES:
        raise ValueError(f"unknown model: {name}")
    related = []
    if selector.startswith("+"):
        related += [f"+{parent}" for parent in MODEL_TABLES[name].inputs]
    if selector.endswith("+"):
        related += [
            f"{child}+" for child, model in MODEL_TABLES.items() if name in model.inputs
        ]
    return {name}.union(*map(selected_tables, related))


class Warehouse:
    """A folder holding the model tables and both whitelists. Defaults to a new scratch folder."""

    def __init__(
        self, spark: SparkSession, folder: str | None = None, floor: date = FLOOR
    ) -> None:
        self.spark = spark
        self.folder = folder or new_scratch_path(spark, "warehouse")
        self.floor = floor
        self._settings = Journal(spark, self.path("_settings"))

    @property
    def settings(self) -> Record | None:
        """The options used to build the stored tables."""
        return self._settings.latest()

    @property
    def stored_floor(self) -> date:
        """The floor date used to build the stored tables."""
        settings = self.settings
        return date.fromisoformat(settings["floor"]) if settings else self.floor

    @property
    def is_built(self) -> bool:
        """Whether run settings are recorded and all model tables have been written."""
        return bool(self.settings) and all(map(self.has, MODEL_TABLES))

    def require_settings(self, settings: Record, replaces_all: bool) -> None:
        """Validate and record a run's options. Changing them requires replacing all tables."""
        stored = self.settings
        if stored and stored != settings and not replaces_all:
            raise ValueError(
                f"{self.folder} has the options {stored}; others need a full refresh"
            )
        if stored != settings:
            self._settings.append(settings)

    def path(self, name: str) -> str:
        """Return the storage path of the table or state called ``name``."""
        return f"{self.folder}/{name}"

    def table(self, name: str) -> DatePartitionedTable:
        """Return the date-partitioned table for model ``name``."""
        return DatePartitionedTable(
            self.spark, self.path(name), MODEL_TABLES[name].cluster_by, floor=self.floor
        )

    def has(self, name: str) -> bool:
        """Return whether a write of this model has ever completed, even an empty one."""
        table = self.table(name)
        return bool(table.description or table.days())

    def read(self, name: str, window: DateWindow | None = None) -> DataFrame:
        """Read a model table without the audit column."""
        table = self.table(name)
        return (table.read_window(window) if window else table.read()).drop(
            AUDIT_COLUMN
        )

    def write(
        self,
        name: str,
        df: DataFrame,
        window: DateWindow | None,
        run_at: datetime | None = None,
        rebalance: bool = True,
    ) -> None:
        """Overwrite the partitions in ``window``, setting the audit column to ``run_at``.

        If there is no window or the model is cumulative, the whole table is overwritten. The
        ``rebalance`` shuffle can be skipped if input tasks are evenly sized and span few days each.
        """
        audited = df.withColumn(AUDIT_COLUMN, lit(run_at or datetime.now(UTC)))
        table = self.table(name)
        docs = _DESCRIPTIONS["tables"][name]
        if window and not MODEL_TABLES[name].is_cumulative:
            table.replace_window(audited, window, rebalance)
        else:
            table.replace(audited, rebalance)
        table.describe(
            docs["description"], _DESCRIPTIONS["columns"] | docs.get("columns", {})
        )

    def save_by_day(
        self,
        name: str,
        df: DataFrame,
        cluster_by: Sequence[str],
        time_column: str = "block_timestamp",
        date_column: str | None = None,
    ) -> DataFrame:
        """Overwrite a date-partitioned, non-model table and read it back."""
        table = DatePartitionedTable(
            self.spark, self.path(name), cluster_by, time_column, date_column
        )
        table.replace(df)
        return table.read()

    def seed(self, name: str) -> HashPartitionedTable:
        """Return the seed table that stores the raw whitelist ``name``."""
        return HashPartitionedTable(
            self.spark, self.path(name), [SEED_KEYS[name]], shards=1
        )

    def load_whitelists(self, extract: Extract) -> None:
        """Fully overwrite both stored whitelists with those from the extract."""

        def load_seed(name: str) -> None:
            self.seed(name).replace(extract.read(name), rebalance=False)

        map_concurrently(self.spark, load_seed, SEED_KEYS)

    def tokens(self) -> DataFrame:
        """Return the stored token whitelist as a lookup table."""
        return normalize_token_whitelist(self.seed("token_whitelist").read())

    def pools(self) -> DataFrame:
        """Return the stored pool whitelist as a lookup table."""
        return build_listed_pools(self.seed("pool_whitelist").read(), self.tokens())

    def sizes(self) -> DataFrame:
        """Return ``n_rows`` and ``last_timestamp`` for each stored model table."""
        agg_exprs = "count(*) AS n_rows", "max(block_timestamp) AS last_timestamp"
        tables = self._stored_models().items()
        sizes = (
            df.selectExpr(f"'{name}' AS table_name", *agg_exprs) for name, df in tables
        )
        return reduce(DataFrame.union, sizes)

    def inventory(self) -> DataFrame:
        """Return the row count and timestamp range for each stored model table and date."""
        tables = (
            df.select(
                lit(name).alias("table_name"),
                lit(MODEL_TABLES[name].stage).alias("stage"),
                "block_timestamp",
            )
            for name, df in self._stored_models().items()
        )
        return (
            reduce(DataFrame.union, tables)
            .groupBy(
                "table_name", utc_date("block_timestamp").alias("block_date"), "stage"
            )
            .agg(
                count("*").alias("n_rows"),
                F.min("block_timestamp").alias("first_timestamp"),
                F.max("block_timestamp").alias("last_timestamp"),
            )
        )

    def check(self) -> DataFrame:
        """Run all data tests and return the results. Tests on a table that was never built fail."""
        return run_checks(self._stored_models(), MODEL_CHECKS)

    def _stored_models(self) -> dict[str, DataFrame]:
        stored = {name: self.read(name) for name in MODEL_TABLES if self.has(name)}
        if not stored:
            raise FileNotFoundError(f"no model table has been written in {self.folder}")
        return stored
