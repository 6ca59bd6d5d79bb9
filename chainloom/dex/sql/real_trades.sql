-- The trades in which a known trader gave something and got something.
-- uses: trades
SELECT *, (block_timestamp, block_number, log_index, transaction_hash) AS chain_order
FROM trades
WHERE trader IS NOT NULL AND amount_in > 0 AND amount_out > 0
