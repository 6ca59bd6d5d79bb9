-- uses: lp_positions, pool_states
WITH standing AS (
    FROM lp_positions WHERE is_open AND tick_lower < tick_upper
), bands AS (
    SELECT pool_address, low, lead(low) OVER (PARTITION BY pool_address ORDER BY low) AS high
    FROM (SELECT DISTINCT pool_address, unnest([tick_lower, tick_upper]) AS low FROM standing)
), covered AS (
    SELECT pool_address, low, high, count(*) AS n_positions, sum(liquidity) AS liquidity
    FROM bands JOIN standing USING (pool_address)
    WHERE tick_lower <= low AND high <= tick_upper
    GROUP BY ALL
), held AS (
    SELECT *, pow(1.0001, low / 2) AS a, pow(1.0001, high / 2) AS b,
        greatest(a, least(b, sqrt(p))) AS s
    FROM covered JOIN pool_states USING (pool_address)
)
SELECT pool_address, low AS tick_lower, high AS tick_upper, n_positions, liquidity,
    liquidity::DOUBLE * (1 / s - 1 / b) / pow(10, token0_decimals) AS amount0,
    liquidity::DOUBLE * (s - a) / pow(10, token1_decimals) AS amount1,
    CASE WHEN s = a THEN 'token0' WHEN s = b THEN 'token1' ELSE 'both' END AS side,
    amount0 * usd0 + amount1 * usd1 AS value_usd
FROM held
