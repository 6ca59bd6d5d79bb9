-- uses: trades
SELECT trader, count(*) AS n_trades, count(DISTINCT pool_address) AS n_pools,
    count(DISTINCT date_trunc('hour', block_timestamp)) AS n_active_hours,
    ifnull(sum(notional_usd) FILTER (notional_usd > 0), 0) AS volume_usd,
    ifnull(median(notional_usd) FILTER (notional_usd > 0), 0) AS median_trade_usd,
    count(*) FILTER (is_stable) / count(*) AS buy_share
FROM trades LEFT JOIN listed_tokens ON token_address = token_in_address
WHERE trader IS NOT NULL
GROUP BY ALL
