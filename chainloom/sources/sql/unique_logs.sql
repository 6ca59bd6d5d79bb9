-- Each raw log once, with times as UTC wall-clock values.
SELECT DISTINCT * REPLACE (
    make_timestamp(epoch_us(block_timestamp)) AS block_timestamp,
    make_timestamp(epoch_us(loaded_at)) AS loaded_at
)
FROM chain_logs
