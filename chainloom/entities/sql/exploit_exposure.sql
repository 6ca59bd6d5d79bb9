-- uses: wallet_moves
WITH RECURSIVE exploiters AS (
    SELECT address FROM entity_labels_current WHERE category = 'exploiter'
), tainted AS (
    FROM wallet_moves WHERE sender IN (FROM exploiters)
    UNION
    SELECT m.* FROM tainted t JOIN wallet_moves m ON m.sender = t.receiver AND m.turn > t.turn
)
SELECT receiver AS address, min(block_timestamp) AS exposed_at,
    arg_min(transaction_hash, turn) AS transaction_hash, arg_min(sender, turn) AS via_address,
    count(*) AS n_tainted
FROM tainted
WHERE receiver NOT IN (FROM exploiters)
GROUP BY ALL
