-- uses: listed_pairs
SELECT transaction_hash, log_index, block_number, block_timestamp, pair_address,
    token0.token_address AS token0_address, token1.token_address AS token1_address,
    numbers['reserve0'] AS reserve0, numbers['reserve1'] AS reserve1,
    reserve1::DOUBLE / nullif(reserve0::DOUBLE, 0) * pow(10, token0.decimals - token1.decimals)
        AS token1_per_token0
FROM typed_events JOIN listed_pairs ON emitter = pair_address
WHERE event_name = 'Sync' AND block_timestamp >= '2026-09-23'
