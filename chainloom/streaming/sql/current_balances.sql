-- uses: transfer_legs
SELECT address, token_address, ifnull(sum(delta_raw), 0) AS balance_raw,
    balance_raw::DOUBLE / pow(10, decimals) AS balance, count(*) AS n_legs,
    max(block_timestamp) AS last_transfer_at
FROM transfer_legs NATURAL JOIN listed_tokens
GROUP BY address, token_address, decimals
