-- uses: inventory_steps, marks
WITH lots AS (
    SELECT *, least(quantity, bought - max(used) OVER (PARTITION BY trader, token_address))
        AS unsold
    FROM inventory_steps
), positions AS (
    SELECT trader, token_address, sum(unsold / pow(10, decimals)) AS open_quantity,
        count(*) AS n_open_lots, min(block_timestamp) AS oldest_lot_at,
        sum(unsold / quantity * money) AS cost_usd
    FROM lots WHERE is_buy AND unsold > 0 GROUP BY ALL
), last_marks AS (
    SELECT token_address, arg_max(mark, priced_at) AS price_usd FROM marks GROUP BY ALL
)
SELECT *, open_quantity * price_usd AS value_usd, value_usd - cost_usd AS unrealized_pnl_usd
FROM positions NATURAL LEFT JOIN last_marks
