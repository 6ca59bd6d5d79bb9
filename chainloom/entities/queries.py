"""Entity queries over an extract. Queries that persist a table write it under ``store``."""

from pyspark.sql import DataFrame, SparkSession

from chainloom.entities import flows, history, network
from chainloom.plans.models import Models
from chainloom.plans.warehouse import Warehouse
from chainloom.session import map_concurrently
from chainloom.sources.extract import Source
from chainloom.sources.scratch import materialize


def entity_tags_normalize(
    spark: SparkSession, source: Source, store: str | None = None
) -> DataFrame:
    """Persist and return normalized tags from all providers, one row per poll."""
    polls = Models.open(spark, source).polls
    return Warehouse(spark, store).save_by_day(
        "entity_polls", polls, ["address"], "polled_at"
    )


def entity_labels_current(spark: SparkSession, source: Source) -> DataFrame:
    """Return the current category of each address by majority vote across providers."""
    return Models.open(spark, source).labels


def entity_token_flows(spark: SparkSession, source: Source) -> DataFrame:
    """Return daily token flows for each category of tagged addresses."""
    models = Models.open(spark, source)
    return flows.compute_category_flows(
        models.legs, history.build_tag_history(models.polls)
    )


def deposit_address_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Return untagged addresses that forward tokens only to one exchange wallet."""
    models = Models.open(spark, source)
    return flows.find_deposit_addresses(models.legs, materialize(models.labels))


def holders_to_exchanges(spark: SparkSession, source: Source) -> DataFrame:
    """Return daily exchange inflows grouped by the sender's holding period."""
    models = Models.open(spark, source)
    legs = models.legs.drop("transaction_hash", "log_index", "block_number")
    legs, labels = map_concurrently(spark, materialize, [legs, models.labels])
    return flows.compute_exchange_inflows_by_age(legs, labels)


def _load_wallet_graph(
    spark: SparkSession, source: Source
) -> tuple[DataFrame, DataFrame]:
    """Load wallet-to-wallet transfers and the current labels."""
    models = Models.open(spark, source)
    transactions = models.extract.read("chain_transactions")
    return (
        network.get_wallet_transfers(models.transfers, transactions, models.labels),
        models.labels,
    )


def address_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Group wallets into likely entities using connected components of the transfer graph."""
    transfers, _ = _load_wallet_graph(spark, source)
    return network.cluster_addresses(transfers)


def soft_label_spread(spark: SparkSession, source: Source) -> DataFrame:
    """Return soft labels for untagged wallets, propagated from tagged counterparties."""
    return network.propagate_labels(*_load_wallet_graph(spark, source))


def exploit_exposure(spark: SparkSession, source: Source) -> DataFrame:
    """Return wallets that may have received funds originating from known exploiters."""
    return network.trace_exploit_exposure(*_load_wallet_graph(spark, source))
