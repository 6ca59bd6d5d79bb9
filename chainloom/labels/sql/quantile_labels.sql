-- uses: smart_traders
SELECT address, block_timestamp,
    percent_rank() OVER (PARTITION BY block_timestamp ORDER BY round(value_usd, 2)) AS size_rank,
    percent_rank() OVER (
        PARTITION BY block_timestamp ORDER BY round(ifnull(turnover_ratio_24, 0), 6)
    ) AS activity_rank,
    size_rank >= 0.99 AS is_whale, activity_rank >= 0.9 AS is_active
FROM smart_traders
WHERE value_usd > 1
