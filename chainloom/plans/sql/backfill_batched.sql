-- uses: token_prices_1h
SELECT *, time_bucket(INTERVAL 3 DAY, block_timestamp::DATE, DATE '2026-09-23') AS batch_start
FROM token_prices_1h
WHERE block_timestamp < '2026-10-01'
