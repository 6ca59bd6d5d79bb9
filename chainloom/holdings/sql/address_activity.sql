-- uses: transfer_days
WITH parts AS (
    SELECT DISTINCT address, transaction_hash, log_index, block_timestamp::DATE AS moved_on
    FROM transfer_legs
)
SELECT address, day AS block_date, count(*) FILTER (moved_on = day) AS n_transfers,
    count(*) FILTER (moved_on > day - 3) AS n_transfers_3d,
    (day - max(moved_on))::INTEGER AS idle_days,
    CASE WHEN min(moved_on) = day THEN 'new' WHEN n_transfers_3d > 0 THEN 'active'
         ELSE 'inactive' END AS status
FROM parts JOIN transfer_days ON moved_on <= day
GROUP BY address, day
