-- uses: transfer_days
SELECT day AS snapshot_date, address, token_address, sum(delta_raw) AS balance_raw,
    balance_raw::DOUBLE / pow(10, decimals) AS balance, max(block_timestamp) AS last_moved_at
FROM transfer_legs NATURAL JOIN listed_tokens JOIN transfer_days ON block_timestamp::DATE <= day
WHERE delta_raw <> 0
GROUP BY day, address, token_address, decimals
HAVING balance_raw <> 0
