-- uses: inventory_steps
SELECT trader, token_address, count(*) FILTER (is_buy) AS n_buys,
    count(*) FILTER (NOT is_buy) AS n_sells,
    sum(matched / quantity * money - released) AS realized_pnl_usd,
    sum(if(is_buy, 0, quantity - matched) / pow(10, decimals)) AS unmatched_quantity,
    arg_max(holding / pow(10, decimals), step) AS open_quantity,
    arg_max(cost, step) AS open_cost_usd
FROM inventory_steps
GROUP BY ALL
