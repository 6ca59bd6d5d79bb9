-- uses: leaderboard_first_day as first_day, realized_pnl_fifo
WITH periods (window_start, window_end) AS (
    VALUES (TIMESTAMP '2026-09-22', TIMESTAMP '2026-09-25 06:00:00'), ('2026-09-27', '2026-09-30')
), traders AS (
    SELECT window_start, trader, count(*) AS n_sales,
        count(*) FILTER (s.realized_pnl_usd > 0) AS n_wins, sum(cost_usd) AS cost_usd,
        sum(s.realized_pnl_usd) AS realized_pnl_usd
    FROM realized_pnl_fifo s JOIN periods
        ON block_timestamp >= window_start AND block_timestamp < window_end
    WHERE n_lots > 0
    GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY window_start ORDER BY realized_pnl_usd DESC) AS pnl_rank
FROM traders
