-- uses: lp_position_value
WITH sided AS (
    SELECT *, CASE WHEN token0_is_stable AND NOT token1_is_stable THEN ['token0', 'token1']
                   WHEN token1_is_stable AND NOT token0_is_stable THEN ['token1', 'token0'] END
        AS stable_first
    FROM lp_position_value JOIN listed_pools USING (pool_address)
)
SELECT provider, count(*) AS n_positions, count(DISTINCT pool_address) AS n_pools,
    count(*) FILTER (side = 'both') AS n_two_sided,
    count(*) FILTER (side = stable_first[1]) AS n_bids,
    count(*) FILTER (side = stable_first[2]) AS n_asks, sum(value_usd) AS value_usd,
    CASE sign(n_bids - n_asks) WHEN 1 THEN 'bull' WHEN -1 THEN 'bear' ELSE 'neutral' END AS stance
FROM sided
GROUP BY provider
