-- uses: trades
SELECT swap_id, block_number, block_timestamp, transaction_hash, log_index, pool_address,
    pool_name, fee_tier, token0_address, token0_symbol, token1_address, token1_symbol,
    token1_per_token0, 1 / nullif(token1_per_token0, 0) AS token0_per_token1,
    if(token1_is_stable, token1_per_token0, if(token0_is_stable, 1, NULL)) AS token0_price_usd,
    if(token1_is_stable, 1, if(token0_is_stable, token0_per_token1, NULL)) AS token1_price_usd,
    trader, token_in_symbol, token_out_symbol, amount_in, amount_out
FROM trades
