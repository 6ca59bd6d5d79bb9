-- The counts that the daily sketches estimate.
-- uses: trades
WITH seen AS (
    SELECT pool_address, block_timestamp::DATE AS block_date, trader
    FROM trades WHERE trader IS NOT NULL
)
SELECT pool_address, block_date, count(*) AS n_swaps, count(DISTINCT trader) AS traders_day,
    (SELECT count(DISTINCT trader) FROM seen earlier
     WHERE earlier.pool_address = seen.pool_address AND earlier.block_date <= seen.block_date)
        AS traders_to_date
FROM seen
GROUP BY pool_address, block_date
