"""Audits of the raw sources for duplicates, orphaned records and malformed values."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, lit, lower, size, when

from chainloom.dex.listings import build_listed_pools, normalize_token_whitelist
from chainloom.dex.swaps import SWAP
from chainloom.functions.chain import LOG_KEY, is_live
from chainloom.functions.words import WORD_DIGITS
from chainloom.holdings.transfers import has_valid_quantity
from chainloom.operators.placement import broadcast_if_small
from chainloom.sources.extract import Extract

# SQL for the checked and failed row counts. Expects input grouped by key with a ``count`` column.
_DUPLICATE_CHECK = ("coalesce(sum(count), 0)", "coalesce(sum(count - 1), 0)")


def _expect(condition: str, among: str = "true") -> tuple[str, str]:
    """Return SQL for the checked and failed row counts. A null condition counts as a failure."""
    return f"count_if({among})", f"count_if({among} AND ({condition}) IS NOT TRUE)"


def _build_report(df: DataFrame, **checks: tuple[str, str]) -> DataFrame:
    results = (
        f"struct('{name}' AS check_name, {checked} AS n_checked, {failed} AS n_failed)"
        for name, (checked, failed) in checks.items()
    )
    return df.selectExpr(f"array({', '.join(results)}) AS results").select(
        inline("results")
    )


def _with_match_flag(df: DataFrame, flag_column: str, keys: DataFrame) -> DataFrame:
    """Left join ``keys`` on all its columns, adding ``flag_column``: true if matched, else null."""
    return df.join(keys.withColumn(flag_column, lit(True)), keys.columns, "left")


def _audit_logs(extract: Extract, pools: DataFrame) -> DataFrame:
    payload_regex = rf"^0x[0-9a-fA-F]{{{WORD_DIGITS * len(SWAP.data)}}}\z"
    is_well_formed = (size("topics") == 1 + len(SWAP.topics)) & col("data").rlike(
        payload_regex
    )
    logs = (
        extract.read("chain_logs")
        .groupBy(
            *LOG_KEY,
            "block_number",
            "block_hash",
            when(SWAP.matches(), lower("address")).alias("pool_address"),
            is_live().alias("live"),
            is_well_formed.alias("whole"),
        )
        .count()
    )
    blocks = extract.read("chain_blocks").select("block_number", "block_hash")
    transaction_hashes = (
        extract.read("chain_transactions").select("transaction_hash").distinct()
    )
    logs = _with_match_flag(
        logs, "listed_swap", broadcast_if_small(pools.select("pool_address"))
    )
    logs = _with_match_flag(logs, "has_transaction", transaction_hashes)
    logs = _with_match_flag(logs, "has_block", blocks)
    return _build_report(
        logs,
        log_repeats=_DUPLICATE_CHECK,
        log_transaction=_expect("has_transaction", among="live"),
        log_block=_expect("has_block", among="live"),
        swap_payload=_expect("whole", among="live AND listed_swap"),
    )


def _audit_transactions(extract: Extract) -> DataFrame:
    transactions = (
        extract.read("chain_transactions").groupBy("transaction_hash").count()
    )
    receipts = extract.read("chain_receipts").select("transaction_hash").distinct()
    return _build_report(
        _with_match_flag(transactions, "has_receipt", receipts),
        transaction_repeats=_DUPLICATE_CHECK,
        transaction_receipt=_expect("has_receipt"),
    )


def _audit_transfers(extract: Extract, tokens: DataFrame) -> DataFrame:
    transfers = (
        extract.read("token_transfers")
        .groupBy(
            *LOG_KEY,
            lower("address").alias("token_address"),
            is_live().alias("live"),
            has_valid_quantity().alias("readable"),
        )
        .count()
    )
    return _build_report(
        _with_match_flag(
            transfers, "listed", broadcast_if_small(tokens.select("token_address"))
        ),
        transfer_repeats=_DUPLICATE_CHECK,
        transfer_quantity=_expect("readable", among="live AND listed"),
    )


def audit_sources(extract: Extract) -> DataFrame:
    """Run all source audits and return the checked and failed row counts for each check."""
    tokens = normalize_token_whitelist(extract.read("token_whitelist"))
    pools = build_listed_pools(extract.read("pool_whitelist"), tokens)
    both_listed = _expect("token0_symbol IS NOT NULL AND token1_symbol IS NOT NULL")
    reports = [
        _audit_logs(extract, pools),
        _audit_transactions(extract),
        _audit_transfers(extract, tokens),
        _build_report(pools, pool_tokens=both_listed),
    ]
    return reduce(DataFrame.union, reports)
