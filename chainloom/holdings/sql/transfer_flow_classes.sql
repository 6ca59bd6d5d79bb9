-- uses: unique_transfers, unique_transactions, typed_events
WITH moves AS (
    SELECT transaction_hash, log_index, block_timestamp, lower(address) AS token_address,
        lower(from_address) AS from_address, lower(to_address) AS to_address, quantity
    FROM unique_transfers WHERE removed IS NOT TRUE
), classed AS (
    SELECT m.*, CASE
        WHEN from_address = '0x' || repeat('0', 40) THEN 'mint'
        WHEN to_address = '0x' || repeat('0', 40) THEN 'burn'
        WHEN from_address = to_address THEN 'self'
        WHEN bool_or(event_name IN ('Swap', 'PairSwap') AND emitter IN (from_address, to_address))
            THEN 'swap'
        WHEN bool_or(
            event_name IN ('Mint', 'Burn', 'Collect') AND emitter IN (from_address, to_address)
        ) THEN 'liquidity'
        WHEN bool_or(event_name IN ('Swap', 'PairSwap')) THEN 'routing'
        ELSE 'external'
    END AS flow_class
    FROM moves m LEFT JOIN typed_events e USING (transaction_hash)
    GROUP BY 1, 2, 3, 4, 5, 6, 7
)
SELECT c.*, lower(t.from_address) AS initiator, CASE
    WHEN initiator IS NULL THEN 'unknown'
    WHEN initiator = c.from_address THEN 'sender'
    WHEN initiator = c.to_address THEN 'recipient'
    ELSE 'third_party'
END AS initiated_by
FROM classed c LEFT JOIN unique_transactions t USING (transaction_hash)
