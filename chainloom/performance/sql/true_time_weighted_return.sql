-- uses: pnl_net_of_flows
WITH cuts AS (
    SELECT address, block_timestamp AS starts FROM watched_legs
    UNION
    SELECT address, block_date::TIMESTAMP FROM pnl_net_of_flows
), pieces AS (
    SELECT *, ifnull(lead(starts) OVER (PARTITION BY address ORDER BY starts), starts::DATE + 1)
        AS ends
    FROM cuts
), holdings AS (
    SELECT p.address, starts, ends, token_address, is_stable,
        sum(delta_raw)::DOUBLE / pow(10, any_value(decimals)) AS held
    FROM pieces p LEFT JOIN watched_legs l ON l.address = p.address AND block_timestamp <= starts
    GROUP BY ALL
), valued AS (
    SELECT address, starts, sum(held * if(is_stable, 1, a.mark)) AS before,
        sum(held * if(is_stable, 1, b.mark + 0 * a.mark)) AS after
    FROM holdings h
    ASOF LEFT JOIN marks a ON h.token_address = a.token_address AND starts >= a.priced_at
    ASOF LEFT JOIN marks b ON h.token_address = b.token_address AND ends >= b.priced_at
    GROUP BY ALL
)
SELECT address, starts::DATE AS block_date, count(*) AS n_periods,
    count(*) FILTER (before > 1 AND after > 1) AS n_valued,
    product(after / before) FILTER (before > 1 AND after > 1) - 1 AS twr
FROM valued
GROUP BY ALL
