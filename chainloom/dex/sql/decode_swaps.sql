-- uses: typed_events, unique_transactions, listed_pools, first_day
SELECT e.transaction_hash || '-' || e.log_index AS swap_id, e.block_number, e.block_timestamp,
    l.block_hash, e.transaction_hash, l.transaction_index, e.log_index, emitter AS pool_address,
    lower(t.from_address) AS initiator, lower(t.to_address) AS tx_to,
    '0x' || lower(topics[2][27:66]) AS sender, '0x' || lower(topics[3][27:66]) AS recipient,
    numbers['amount0'] AS amount0, numbers['amount1'] AS amount1, price AS price_raw,
    numbers['liquidity'] AS liquidity,
    CASE WHEN regexp_full_match(data[259:322], '[0-9a-fA-F]{64}')
         THEN (('0x' || data[293:307])::BIGINT::HUGEINT << 60) + ('0x' || data[308:322])::BIGINT
    END::DECIMAL(38, 0) AS tick_raw,
    try_cast(numbers['tick'] AS INTEGER) AS tick, data AS raw_data, topics AS raw_topics,
    CASE WHEN initiator IS NULL THEN false ELSE initiator <> sender END AS is_routed,
    'Swap(address,address,int256,int256,uint160,uint128,int24)' AS event_signature
FROM typed_events e
JOIN unique_logs l USING (transaction_hash, log_index)
LEFT JOIN unique_transactions t
    ON t.transaction_hash = e.transaction_hash AND t.block_timestamp >= (FROM first_day)
WHERE event_name = 'Swap' AND e.block_timestamp >= (FROM first_day)
    AND emitter IN (SELECT pool_address FROM listed_pools)
