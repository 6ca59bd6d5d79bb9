-- uses: watched_legs, marks
SELECT transaction_hash, log_index, direction, block_timestamp, address, l.token_address, amount,
    if(is_stable, 1, mark) AS price_usd, if(is_stable, NULL, m.priced_at) AS priced_at,
    amount * price_usd AS flow_usd
FROM watched_legs l ASOF LEFT JOIN marks m
    ON l.token_address = m.token_address AND block_timestamp >= m.priced_at
