-- uses: trader_index
WITH profiles (profile, size, min_beta, max_beta, hedge) AS (
    VALUES ('neutral', 500, -0.2, 0.2, 0), ('high_beta', 100, 0.8, 3, 0), ('hedged', 500, -2, 2, 1),
        ('net_short', 100, 0.2, 2, 2)
), members AS (
    SELECT profile, block_timestamp AS rebalanced_at, address, beta_24 AS beta
    FROM smart_signers_hourly JOIN profiles ON round(beta_24, 6) BETWEEN min_beta AND max_beta
    WHERE hour(block_timestamp) = 0 AND n_obs >= 12 AND value_usd > 1 AND sharpe_24 IS NOT NULL
    QUALIFY size >= row_number() OVER (
        PARTITION BY profile, block_timestamp ORDER BY round(sharpe_24, 6) DESC, address
    )
), gains AS (
    SELECT profile, block_timestamp, rebalanced_at, count(beta) AS n_members,
        ifnull(avg(beta), 0) AS mean_beta, -hedge * mean_beta AS benchmark_weight,
        avg(ifnull(exp(logret) - 1, 0)) + benchmark_weight * ifnull(exp(max(btc_logret)) - 1, 0)
            AS index_return
    FROM (SELECT block_timestamp, rebalanced_at, profile, hedge FROM trader_index, profiles)
    LEFT JOIN members USING (profile, rebalanced_at)
    LEFT JOIN smart_signers_hourly USING (address, block_timestamp)
    GROUP BY profile, hedge, block_timestamp, rebalanced_at
)
SELECT *, 100 * product(1 + index_return) OVER (PARTITION BY profile ORDER BY block_timestamp)
    AS index_level
FROM gains
