-- uses: inventory_steps
WITH lots_used AS (
    SELECT s.swap_id, count(*) AS n,
        sum((least(s.used, b.bought) - greatest(s.used - s.matched, b.bought - b.quantity))
            / b.quantity * b.money) AS paid
    FROM inventory_steps s JOIN inventory_steps b USING (trader, token_address)
    WHERE s.matched > 0 AND b.is_buy
        AND b.bought > s.used - s.matched AND b.bought - b.quantity < s.used
    GROUP BY ALL
)
SELECT swap_id, trader, token_address, block_timestamp,
    quantity / pow(10, decimals) AS sold_quantity, matched / pow(10, decimals) AS matched_quantity,
    ifnull(n, 0) AS n_lots, matched / quantity * money AS proceeds_usd, ifnull(paid, 0) AS cost_usd,
    proceeds_usd - cost_usd AS realized_pnl_usd
FROM inventory_steps LEFT JOIN lots_used USING (swap_id)
WHERE NOT is_buy
