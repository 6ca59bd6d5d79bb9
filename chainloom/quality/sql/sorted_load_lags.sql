-- Every lag of each source and day in order, to hold estimated quantiles against.
-- uses: unique_logs, unique_transactions, unique_transfers
WITH arrivals AS (
    SELECT 'chain_logs' AS source_name, block_timestamp, loaded_at FROM unique_logs
    UNION ALL SELECT 'chain_transactions', block_timestamp, loaded_at FROM unique_transactions
    UNION ALL SELECT 'token_transfers', block_timestamp, loaded_at FROM unique_transfers
)
SELECT source_name, block_timestamp::DATE AS block_date,
    list_sort(list((epoch_us(loaded_at) - epoch_us(block_timestamp)) / 1e6)) AS lags
FROM arrivals
GROUP BY ALL
