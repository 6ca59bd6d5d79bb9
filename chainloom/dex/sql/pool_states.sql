-- Each fully listed pool's last raw price, p, and the latest USD prices of its tokens.
-- uses: token_prices_1h
WITH last_prices AS (
    SELECT pool_address,
        last(price_raw ORDER BY block_timestamp, block_number, log_index, transaction_hash) AS p
    FROM decode_swaps WHERE price_raw > 0 GROUP BY ALL
), usd AS (
    SELECT token_address, arg_max(price_usd, block_timestamp) AS usd
    FROM token_prices_1h GROUP BY ALL
)
SELECT listed_pools.*, p, u0.usd AS usd0, u1.usd AS usd1
FROM listed_pools JOIN last_prices USING (pool_address)
LEFT JOIN usd u0 ON u0.token_address = token0_address
LEFT JOIN usd u1 ON u1.token_address = token1_address
WHERE token0_decimals + token1_decimals IS NOT NULL
