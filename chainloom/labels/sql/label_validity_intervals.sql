-- uses: smart_trader_verdict
WITH held AS (
    SELECT address, block_timestamp, 'whale' AS label FROM quantile_labels WHERE is_whale
    UNION ALL SELECT address, block_timestamp, 'active' FROM quantile_labels WHERE is_active
    UNION ALL SELECT address, block_timestamp, 'smart' FROM smart_trader_verdict WHERE is_smart
), an_hour_later AS (
    SELECT address, block_timestamp + INTERVAL 1 HOUR AS block_timestamp, label FROM held
), runs AS (
    SELECT address, label, s.block_timestamp AS starts, min(e.block_timestamp) AS ends
    FROM (FROM held EXCEPT FROM an_hour_later) s
    JOIN (FROM an_hour_later EXCEPT FROM held) e USING (address, label)
    WHERE e.block_timestamp > s.block_timestamp
    GROUP BY ALL
)
SELECT address, label, starts AS timestamp_from,
    if(ends <= (SELECT max(block_timestamp) FROM smart_traders), ends, NULL) AS timestamp_to,
    date_diff('hour', starts, ends) AS n_hours
FROM runs
