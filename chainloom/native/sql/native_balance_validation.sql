-- uses: native_transfers, staking_payouts, unique_transactions
WITH movements (mover, block, wei) AS (
    SELECT to_address, block_number, value_wei::HUGEINT FROM native_transfers
    UNION ALL SELECT from_address, block_number, -value_wei::HUGEINT FROM native_transfers
    UNION ALL SELECT lower(address), block_number, amount::HUGEINT * 1000000000 FROM staking_payouts
    UNION ALL SELECT lower(from_address), t.block_number, -gas_used::HUGEINT * effective_gas_price
    FROM unique_transactions t JOIN (SELECT DISTINCT * FROM chain_receipts) USING (transaction_hash)
), periods AS (
    SELECT address, block_number, lag(block_number) OVER states AS previous_block,
        balance - lag(balance) OVER states AS observed_change
    FROM (SELECT DISTINCT * FROM accounts_state WHERE balance IS NOT NULL)
    WINDOW states AS (PARTITION BY address ORDER BY block_number)
    QUALIFY previous_block IS NOT NULL
)
SELECT periods.*, ifnull(sum(wei), 0)::DECIMAL(38, 0) AS expected_change,
    observed_change - expected_change AS difference, difference = 0 AS is_consistent
FROM periods LEFT JOIN movements
    ON mover = address AND block > previous_block AND block <= block_number
GROUP BY address, block_number, previous_block, observed_change
