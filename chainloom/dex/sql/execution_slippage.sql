-- uses: trades
SELECT swap_id, pool_address, block_timestamp,
    lag(if(token1_per_token0 > 0, token1_per_token0, NULL) IGNORE NULLS) OVER (
        PARTITION BY pool_address
        ORDER BY block_timestamp, block_number, log_index, transaction_hash
    ) AS price_before,
    if(token_in_address = token0_address, price_before, 1 / price_before) AS mid_rate,
    amount_out_per_amount_in AS execution_rate,
    if(amount_in > 0 AND amount_out > 0, 10000 * (1 - execution_rate / mid_rate), NULL) AS cost_bps,
    cost_bps - fee_tier / 100 AS slippage_bps
FROM trades
