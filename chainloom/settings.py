"""Defaults shared across jobs. Each can be overridden through a job parameter."""

from datetime import date

# The earliest UTC date the models cover. No run reads or writes earlier dates.
FLOOR = date(2026, 9, 23)

# Number of days a daily run reprocesses to pick up late-arriving rows.
LOOKBACK_DAYS = 3

# The quote token valued at one US dollar, the secondary quote token, and the market benchmark.
QUOTE_SYMBOL = "USDT"
BRIDGE_SYMBOL = "WETH"
BENCHMARK_SYMBOL = "WBTC"
