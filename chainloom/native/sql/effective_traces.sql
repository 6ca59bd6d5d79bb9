-- The traces that no error and no failed receipt has undone.
SELECT DISTINCT * REPLACE (make_timestamp(epoch_us(block_timestamp)) AS block_timestamp)
FROM chain_traces t
WHERE error IS NULL
    AND NOT EXISTS (
        FROM chain_traces above
        WHERE above.transaction_hash = t.transaction_hash AND above.error IS NOT NULL
            AND above.trace_address = t.trace_address[1:len(above.trace_address)]
    )
    AND NOT EXISTS (
        FROM chain_receipts r WHERE r.transaction_hash = t.transaction_hash AND status = 0
    )
