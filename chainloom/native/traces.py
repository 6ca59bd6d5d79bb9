"""Native coin transfers and contract creations derived from call traces."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, isnull, lit, lower

from chainloom.functions.chain import LOG_KEY, is_live, sum_or_zero
from chainloom.operators.placement import prepare_lookup


def filter_successful_traces(
    traces: DataFrame, receipts: DataFrame, predicate: Column
) -> DataFrame:
    """Return the deduplicated traces that match ``predicate`` and were not reverted.

    An error reverts its call and all descendant calls, although the descendants aren't flagged. A
    failed receipt counts as an error at the root. Each trace joins only its own ancestor paths to
    the failures, which avoids a pairwise join between the calls of a large transaction.
    """
    failed_calls = traces.filter(isnotnull("error")).selectExpr(
        "transaction_hash", "trace_address AS path"
    )
    failed_roots = receipts.filter("status = 0").selectExpr(
        "transaction_hash", "CAST(array() AS ARRAY<BIGINT>) AS path"
    )
    failures = (
        failed_calls.union(failed_roots).distinct().withColumn("failed", lit(True))
    )
    calls = traces.filter(predicate & isnull("error")).selectExpr(
        "block_number",
        "trace_index",
        "block_timestamp",
        "transaction_hash",
        "trace_type",
        "lower(action.from_address) AS from_address",
        "lower(action.to_address) AS to_address",
        "action.value AS value_wei",
        "size(trace_address) AS depth",
        "trace_address",
    )
    return (
        calls.withColumn("level", expr("explode(sequence(0, depth))"))
        .withColumn("path", expr("slice(trace_address, 1, level)"))
        .join(prepare_lookup(failures), ["transaction_hash", "path"], "left")
        .groupBy(calls.drop("trace_address").columns)
        .agg(count("failed").alias("n_failed"))
        .filter("n_failed = 0")
        .drop("n_failed")
    )


def native_transfers(traces: DataFrame, receipts: DataFrame) -> DataFrame:
    """Return one row per trace that successfully transferred native coin.

    Delegate calls are excluded because they report a value without transferring it.
    """
    is_transfer = expr(
        "action.value > 0 AND coalesce(action.call_type, 'call') = 'call'"
    )
    return filter_successful_traces(traces, receipts, is_transfer)


def contract_deployers(
    traces: DataFrame, receipts: DataFrame, logs: DataFrame
) -> DataFrame:
    """Return one row per deployer address, with the number of logs its contracts emitted.

    A deployer that creates a contract in a nested call is classified as a factory, not a wallet.
    """
    contracts = (
        filter_successful_traces(traces, receipts, col("trace_type") == "create")
        .dropna(subset=["from_address", "to_address"])
        .groupBy(
            col("from_address").alias("creator"), col("to_address").alias("contract")
        )
        .agg(
            F.max("depth").alias("depth"),
            F.min("block_timestamp").alias("first_at"),
            F.max("block_timestamp").alias("last_at"),
        )
    )
    log_counts = (
        logs.filter(is_live())
        .select(*LOG_KEY, lower("address").alias("contract"))
        .distinct()
        .groupBy("contract")
        .count()
    )
    return (
        contracts.join(log_counts, "contract", "left")
        .groupBy("creator")
        .agg(
            count("*").alias("n_contracts"),
            (F.max("depth") > 0).alias("is_factory"),
            F.min("first_at").alias("first_created_at"),
            F.max("last_at").alias("last_created_at"),
            sum_or_zero("count").alias("n_logs"),
        )
    )
