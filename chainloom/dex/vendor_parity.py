"""Reconciliation of decoded swaps against a vendor's independent decoding of the same logs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, from_json, lower, when

from chainloom.dex.listings import filter_by_pools
from chainloom.functions.chain import LOG_KEY, is_live
from chainloom.functions.times import utc_date
from chainloom.operators.placement import prepare_lookup

# Index of each compared field in the vendor's swap argument array.
ADDRESS_POSITIONS = {"sender": 0, "recipient": 1}
NUMBER_POSITIONS = {"amount0": 2, "amount1": 3, "liquidity": 5, "tick": 6}

# Matches a JSON array of exactly seven strings. Spark's parser alone would also accept numbers,
# nulls and trailing text. Possessive quantifiers keep matching linear in the input length.
_JSON_WHITESPACE = r"[ \t\r\n]*+"
_JSON_STRING = (
    _JSON_WHITESPACE
    + r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
    + _JSON_WHITESPACE
)
SEVEN_STRING_ARRAY_PATTERN = rf"^{_JSON_WHITESPACE}\[{_JSON_STRING}(?:,{_JSON_STRING}){{6}}\]{_JSON_WHITESPACE}\z"


def compare_with_vendor(
    swaps: DataFrame, vendor_events: DataFrame, pools: DataFrame
) -> DataFrame:
    """Return one row per swap in either source, with a ``status`` and any mismatched fields.

    Vendor coverage is partial, so swaps are only compared for pools and days with vendor data.
    """
    day = utc_date("block_timestamp").alias("day")
    vendor_swaps = filter_by_pools(
        vendor_events.filter(is_live() & col("event_signature").startswith("Swap(")),
        pools,
    )
    coverage = vendor_swaps.select(
        lower("address").alias("pool_address"), day
    ).distinct()
    covered_swaps = swaps.select("*", day).join(
        prepare_lookup(coverage), ["pool_address", "day"], "left_semi"
    )

    parsed_args = when(
        col("args").rlike(SEVEN_STRING_ARRAY_PATTERN),
        from_json("args", "ARRAY<STRING>"),
    )
    parsed_vendor_swaps = vendor_swaps.select(
        *LOG_KEY,
        lower("address").alias("their_pool"),
        parsed_args.alias("their_values"),
    ).dropDuplicates(LOG_KEY)

    vendor_exprs = {
        name: f"lower(their_values[{idx}])" for name, idx in ADDRESS_POSITIONS.items()
    }
    vendor_exprs |= {
        name: f"their_values[{idx}]" for name, idx in NUMBER_POSITIONS.items()
    }
    mismatches = (
        F.expr(f"IF(string({name}) = {expr}, NULL, '{name}')")
        for name, expr in vendor_exprs.items()
    )
    return (
        covered_swaps.join(parsed_vendor_swaps, LOG_KEY, "full")
        .withColumns(
            {"our_pool": col("pool_address"), "differing": concat_ws(",", *mismatches)}
        )
        .selectExpr(
            *LOG_KEY,
            "coalesce(our_pool, their_pool) AS pool_address",
            """CASE WHEN their_pool IS NULL THEN 'only_ours'
                    WHEN our_pool IS NULL THEN 'only_theirs'
                    WHEN their_values IS NULL THEN 'unreadable'
                    WHEN differing <> '' THEN 'differs'
                    ELSE 'equal' END AS status""",
            "IF(status = 'differs', differing, NULL) AS differing_fields",
        )
    )
