-- uses: bars_1h
WITH closes AS (
    SELECT block_timestamp, token_address, symbol, is_stable,
        CASE token_address WHEN token0_address THEN token0_price_usd
                           WHEN token1_address THEN token1_price_usd END AS quote
    FROM bars_1h, listed_tokens
)
SELECT block_timestamp, token_address, symbol,
    (coalesce(sum(quote), 0) + is_stable::INT) / (count(quote) + is_stable::INT) AS price_usd,
    count(quote) + is_stable::INT AS n_pools_pricing
FROM closes
GROUP BY block_timestamp, token_address, symbol, is_stable
HAVING n_pools_pricing > 0
