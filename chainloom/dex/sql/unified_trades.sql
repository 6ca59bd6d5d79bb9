-- uses: trades, listed_pairs, resolve_signers
WITH pair_swaps AS (
    SELECT *,
        (numbers['amount0_in'] - numbers['amount0_out'])::DOUBLE / pow(10, token0.decimals) AS a0,
        (numbers['amount1_in'] - numbers['amount1_out'])::DOUBLE / pow(10, token1.decimals) AS a1,
        if(a0 > 0, token0, token1) AS token_in, if(a0 > 0, token1, token0) AS token_out,
        if(a0 > 0, a0, a1) AS amount_in, -if(a0 > 0, a1, a0) AS amount_out
    FROM typed_events
    JOIN listed_pairs ON emitter = pair_address
    LEFT JOIN resolve_signers USING (transaction_hash)
    WHERE event_name = 'PairSwap' AND block_timestamp >= '2026-09-23'
)
SELECT swap_id, dex, block_timestamp, pool_address, trader, token_in_address, token_out_address,
    amount_in, amount_out, notional_usd
FROM trades
UNION ALL
SELECT transaction_hash || '-' || log_index, 'uniswap_v2', block_timestamp, pair_address,
    coalesce(initiator, addresses['sender']), token_in.token_address, token_out.token_address,
    amount_in, amount_out,
    CASE WHEN token_in.is_stable THEN amount_in WHEN token_out.is_stable THEN amount_out END
FROM pair_swaps
