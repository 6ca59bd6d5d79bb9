WITH newest (source_name, micros) AS (
    SELECT 'chain_blocks', epoch_us(max(block_timestamp)) FROM chain_blocks
    UNION ALL SELECT 'chain_logs', epoch_us(max(block_timestamp)) FROM chain_logs
    UNION ALL SELECT 'chain_transactions', epoch_us(max(block_timestamp)) FROM chain_transactions
    UNION ALL SELECT 'token_transfers', epoch_us(max(block_timestamp)) FROM token_transfers
), checks AS (
    SELECT *, TIMESTAMP '2026-10-01 06:00' + to_days(unnest([0, 1, 2])) AS checked_at FROM newest
)
SELECT source_name, checked_at, make_timestamp(micros) AS latest_timestamp,
    floor((epoch_us(checked_at) - micros) / 1e6)::BIGINT AS age_seconds,
    CASE WHEN age_seconds <= 24 * 3600 THEN 'pass' WHEN age_seconds <= 48 * 3600 THEN 'warn'
         ELSE 'error' END AS status
FROM checks
