-- uses: unique_transactions
SELECT lower(from_address) AS signer, t.block_timestamp::DATE AS block_date,
    count(*) AS n_transactions, count(*) FILTER (status = 1) AS n_succeeded,
    count(*) FILTER (status = 0) AS n_failed, n_transactions - n_succeeded - n_failed AS n_unknown,
    ifnull(sum(gas_used::HUGEINT * effective_gas_price), 0)::DECIMAL(38, 0) AS fee_wei,
    sum(if(status = 1, value, 0)) AS sent_wei
FROM unique_transactions t LEFT JOIN (SELECT DISTINCT * FROM chain_receipts)
    USING (transaction_hash)
GROUP BY signer, block_date
