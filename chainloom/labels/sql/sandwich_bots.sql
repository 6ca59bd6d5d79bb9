-- uses: real_trades
WITH fronts AS (
    SELECT *, lead(t) OVER (PARTITION BY trader, pool_address, block_number ORDER BY chain_order)
        AS back
    FROM real_trades t
)
SELECT f.trader, count(DISTINCT f.swap_id) AS n_sandwiches, count(*) AS n_victim_trades,
    ifnull(sum(v.notional_usd), 0) AS victim_usd, min(f.block_timestamp) AS first_seen_at,
    max(f.block_timestamp) AS last_seen_at
FROM fronts f JOIN real_trades v USING (pool_address, block_number, token_in_address)
WHERE back.token_in_address <> f.token_in_address AND back.transaction_hash <> f.transaction_hash
    AND v.trader <> f.trader AND v.chain_order > f.chain_order AND v.chain_order < back.chain_order
GROUP BY ALL
