-- uses: transfer_legs
WITH changes AS (
    SELECT address, token_address, block_number, min(block_timestamp) AS block_timestamp,
        sum(delta_raw) AS delta_raw
    FROM transfer_legs WHERE delta_raw IS NOT NULL GROUP BY ALL
)
SELECT *, sum(delta_raw) OVER blocks AS balance_raw,
    lead(block_number) OVER blocks AS valid_to_block
FROM changes
WHERE delta_raw <> 0
WINDOW blocks AS (PARTITION BY address, token_address ORDER BY block_number)
