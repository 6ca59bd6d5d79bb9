-- The transfers of a positive quantity between two different wallets, numbered in chain order.
-- uses: transfer_legs, entity_labels_current
WITH wallets AS (
    SELECT lower(from_address) FROM chain_transactions
    EXCEPT SELECT address FROM entity_labels_current WHERE category = 'exchange'
)
SELECT address AS sender, counterparty AS receiver, block_timestamp, transaction_hash,
    row_number() OVER (ORDER BY block_timestamp, block_number, log_index, transaction_hash) AS turn
FROM transfer_legs
WHERE delta_raw < 0 AND address <> counterparty
    AND address IN (FROM wallets) AND counterparty IN (FROM wallets)
