-- uses: decode_swaps
WITH scaled AS (
    SELECT *, amount0::DOUBLE / pow(10, token0_decimals) AS a0,
        amount1::DOUBLE / pow(10, token1_decimals) AS a1
    FROM decode_swaps JOIN listed_pools USING (pool_address)
)
SELECT swap_id, block_number, block_timestamp, transaction_hash, log_index, 'uniswap_v3' AS dex,
    pool_address, pool_name, fee_tier, token0_address, token0_symbol, token0_is_stable,
    token1_address, token1_symbol, token1_is_stable, coalesce(initiator, sender) AS trader,
    sender AS pool_caller, recipient AS beneficiary, is_routed,
    if(a0 > 0, token0_address, token1_address) AS token_in_address,
    if(a0 > 0, token0_symbol, token1_symbol) AS token_in_symbol,
    if(a0 > 0, token1_address, token0_address) AS token_out_address,
    if(a0 > 0, token1_symbol, token0_symbol) AS token_out_symbol,
    if(a0 > 0, a0, a1) AS amount_in, -if(a0 > 0, a1, a0) AS amount_out,
    amount_out / nullif(amount_in, 0) AS amount_out_per_amount_in,
    price_raw * pow(10, token0_decimals - token1_decimals) AS token1_per_token0,
    CASE WHEN if(a0 > 0, token0_is_stable, token1_is_stable) THEN amount_in
         WHEN if(a0 > 0, token1_is_stable, token0_is_stable) THEN amount_out END AS notional_usd
FROM scaled
