-- Each token's latest price in every hour of the balances.
-- uses: token_prices_1h, balance_deltas
WITH hours AS (
    SELECT unnest(generate_series(min(block_timestamp), max(block_timestamp), INTERVAL 1 HOUR))
        AS hour_start
    FROM balance_deltas
)
SELECT hour_start AS block_timestamp, token_address,
    arg_max(price_usd, p.block_timestamp) AS price_usd
FROM hours JOIN token_prices_1h p ON p.block_timestamp <= hour_start
GROUP BY ALL
