-- uses: bars_of_both_grains
SELECT pool_address || strftime(block_timestamp, '-%Y-%m-%dT%H') AS bar_id,
    * EXCLUDE (grain, volume_token0, volume_token1, volume_leg_in, volume_leg_out),
    CASE token1_symbol WHEN 'USDT' THEN close END AS token0_price_usd,
    CASE token0_symbol WHEN 'USDT' THEN 1 / nullif(close, 0) END AS token1_price_usd,
    volume_leg_in, volume_leg_out
FROM bars_of_both_grains
WHERE grain = 'hour'
