-- uses: unique_logs, unique_transactions, unique_transfers, listed_pools
WITH live_logs AS (FROM unique_logs WHERE removed IS NOT TRUE)
SELECT 'log_repeats' AS check_name, count(*) AS n_checked,
    count(*) - (SELECT count(*) FROM unique_logs) AS n_failed
FROM chain_logs
UNION ALL
SELECT 'transaction_repeats', count(*), count(*) - (SELECT count(*) FROM unique_transactions)
FROM chain_transactions
UNION ALL
SELECT 'transfer_repeats', count(*), count(*) - (SELECT count(*) FROM unique_transfers)
FROM token_transfers
UNION ALL
SELECT 'log_transaction', count(*),
    count(*) FILTER (transaction_hash NOT IN (SELECT transaction_hash FROM chain_transactions))
FROM live_logs
UNION ALL
SELECT 'log_block', count(*), count(*) - count(miner)
FROM live_logs LEFT JOIN chain_blocks USING (block_number, block_hash)
UNION ALL
SELECT 'transaction_receipt', count(*),
    count(*) FILTER (transaction_hash NOT IN (SELECT transaction_hash FROM chain_receipts))
FROM unique_transactions
UNION ALL
SELECT 'swap_payload', count(*),
    count(*) - count(*) FILTER (len(topics) = 3 AND regexp_full_match(data, '0x[0-9a-fA-F]{320}'))
FROM live_logs JOIN listed_pools ON lower(address) = pool_address
WHERE topics[1] = '0xc42079f94a6350d7e6235f29174924f928cc2ac818eb64fed8004e115fbcca67'
UNION ALL
SELECT 'transfer_quantity', count(*),
    count(*) - count(*) FILTER (regexp_full_match(quantity, '[0-9]{1,38}'))
FROM unique_transfers JOIN listed_tokens ON lower(address) = token_address
WHERE removed IS NOT TRUE
UNION ALL
SELECT 'pool_tokens', count(*), count(*) - count(token0_symbol || token1_symbol) FROM listed_pools
