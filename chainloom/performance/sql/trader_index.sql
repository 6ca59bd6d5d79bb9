-- uses: index_members
WITH hours AS (
    SELECT DISTINCT block_timestamp FROM smart_signers_hourly
), periods AS (
    SELECT h.block_timestamp, max(r.block_timestamp) AS rebalanced_at
    FROM hours h JOIN hours r
        ON r.block_timestamp < h.block_timestamp AND hour(r.block_timestamp) = 0
    GROUP BY ALL
), gains AS (
    SELECT block_timestamp, rebalanced_at, count(rank) AS n_members,
        avg(ifnull(exp(logret) - 1, 0)) AS index_return
    FROM periods
    LEFT JOIN index_members USING (rebalanced_at)
    LEFT JOIN smart_signers_hourly USING (address, block_timestamp)
    GROUP BY ALL
)
SELECT *, 100 * product(1 + index_return) OVER (ORDER BY block_timestamp) AS index_level FROM gains
