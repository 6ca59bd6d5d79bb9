-- uses: listed_tokens
SELECT
    lower(pool_address) AS pool_address, pool_name, fee_tier,
    least(lower(token_a_address), lower(token_b_address)) AS token0_address,
    t0.symbol AS token0_symbol, t0.decimals AS token0_decimals, t0.is_stable AS token0_is_stable,
    greatest(lower(token_a_address), lower(token_b_address)) AS token1_address,
    t1.symbol AS token1_symbol, t1.decimals AS token1_decimals, t1.is_stable AS token1_is_stable
FROM pool_whitelist
LEFT JOIN listed_tokens t0
    ON t0.token_address = least(lower(token_a_address), lower(token_b_address))
LEFT JOIN listed_tokens t1
    ON t1.token_address = greatest(lower(token_a_address), lower(token_b_address))
