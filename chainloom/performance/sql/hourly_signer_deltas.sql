-- The signers' balance changes per hour.
-- uses: transfer_legs, decode_swaps
SELECT date_trunc('hour', block_timestamp) AS block_timestamp, address, token_address,
    sum(delta_raw) AS delta_raw, count(*) AS n_transfers
FROM transfer_legs
WHERE block_timestamp >= '2026-09-23' AND address IN (SELECT initiator FROM decode_swaps)
GROUP BY ALL
