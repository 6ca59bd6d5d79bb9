-- uses: transfer_legs, watchlist
SELECT block_timestamp::DATE::TIMESTAMP AS block_timestamp, address, token_address,
    sum(delta_raw) AS delta_raw, count(*) AS n_transfers
FROM transfer_legs SEMI JOIN watchlist USING (address)
WHERE block_timestamp >= '2026-09-23'
GROUP BY ALL
