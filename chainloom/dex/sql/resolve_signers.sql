-- uses: unique_transactions
SELECT transaction_hash, lower(from_address) AS initiator, lower(to_address) AS tx_to
FROM unique_transactions
WHERE block_timestamp >= '2026-09-23'
