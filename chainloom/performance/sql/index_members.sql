-- uses: smart_signers_hourly
WITH chosen AS (
    SELECT block_timestamp AS rebalanced_at, address, round(s.sharpe_24, 6) AS sharpe_24,
        row_number() OVER (
            PARTITION BY block_timestamp ORDER BY round(s.sharpe_24, 6) DESC, address
        )::INTEGER AS rank
    FROM smart_signers_hourly s
    WHERE hour(block_timestamp) = 0 AND n_obs >= 12 AND value_usd > 1 AND s.sharpe_24 IS NOT NULL
    QUALIFY rank <= 500
)
SELECT *, count(*) OVER (PARTITION BY rebalanced_at) AS n_members FROM chosen
