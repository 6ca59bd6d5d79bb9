-- uses: lp_positions, pool_states
WITH held AS (
    SELECT *, pow(1.0001, tick_lower / 2) AS a, pow(1.0001, tick_upper / 2) AS b,
        greatest(a, least(b, sqrt(p))) AS s,
        liquidity::DOUBLE * (1 / s - 1 / b) AS x, liquidity::DOUBLE * (s - a) AS y
    FROM lp_positions JOIN pool_states USING (pool_address)
    WHERE is_open AND tick_lower < tick_upper
)
SELECT pool_address, provider, tick_lower, tick_upper, x / pow(10, token0_decimals) AS amount0,
    y / pow(10, token1_decimals) AS amount1,
    CASE WHEN s = a THEN 'token0' WHEN s = b THEN 'token1' ELSE 'both' END AS side,
    amount0 * usd0 + amount1 * usd1 AS value_usd,
    ((x + withdrawn0) * p + y + withdrawn1) / nullif(deposited0 * p + deposited1, 0) - 1
        AS impermanent_loss
FROM held
