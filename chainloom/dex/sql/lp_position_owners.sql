-- uses: unique_transfers, typed_events
WITH tokens AS (
    SELECT lower(address) AS nft_address, token_id, count(*) AS n_transfers,
        last(t ORDER BY block_timestamp, block_number, log_index, transaction_hash) AS newest,
        first(t ORDER BY block_timestamp, block_number, log_index, transaction_hash)
            FILTER (lower(from_address) = '0x' || repeat('0', 40)) AS minting
    FROM unique_transfers t
    WHERE removed IS NOT TRUE AND event_type = 'ERC-721' AND token_id IS NOT NULL
    GROUP BY ALL
)
SELECT nft_address, token_id, nullif(lower(newest.to_address), '0x' || repeat('0', 40)) AS owner,
    newest.block_timestamp AS owned_since, lower(minting.to_address) AS minted_to, n_transfers,
    emitter AS pool_address, try_cast(numbers['tick_lower'] AS INTEGER) AS tick_lower,
    try_cast(numbers['tick_upper'] AS INTEGER) AS tick_upper
FROM tokens LEFT JOIN typed_events e
    ON event_name = 'Mint' AND e.transaction_hash = minting.transaction_hash
    AND e.log_index < minting.log_index
QUALIFY row_number() OVER (PARTITION BY nft_address, token_id ORDER BY e.log_index DESC) = 1
