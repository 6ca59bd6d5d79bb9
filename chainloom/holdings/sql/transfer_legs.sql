-- uses: unique_transfers, listed_tokens
WITH ends AS (
    SELECT *, unnest(['out', 'in']) AS direction
    FROM unique_transfers JOIN listed_tokens ON lower(address) = token_address
    WHERE removed IS NOT TRUE
)
SELECT transaction_hash, log_index, direction, block_number, block_timestamp, token_address,
    lower(if(direction = 'in', to_address, from_address)) AS address,
    lower(if(direction = 'in', from_address, to_address)) AS counterparty,
    CASE WHEN regexp_full_match(quantity, '[0-9]{1,38}')
         THEN (if(direction = 'in', '', '-') || quantity)::DECIMAL(38, 0) END AS delta_raw,
    delta_raw::DOUBLE / pow(10, decimals) AS amount
FROM ends
WHERE if(direction = 'in', to_address, from_address) IS NOT NULL
