-- Every day from the first leg to the last.
-- uses: transfer_legs
SELECT unnest(generate_series(
    min(block_timestamp)::DATE, max(block_timestamp)::DATE, INTERVAL 1 DAY
))::DATE AS day
FROM transfer_legs
