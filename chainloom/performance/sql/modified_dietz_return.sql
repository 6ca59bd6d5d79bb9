-- uses: pnl_net_of_flows
WITH weighted AS (
    SELECT address, block_timestamp::DATE AS block_date,
        sum(flow_usd * (1 - epoch(block_timestamp::TIME) / 86400)) AS flow
    FROM flows_valued_asof GROUP BY ALL
)
SELECT address, block_date, pnl_usd, ifnull(flow, 0) AS weighted_flow_usd,
    start_value_usd + weighted_flow_usd AS capital_usd,
    if(capital_usd > 1, pnl_usd / capital_usd, NULL) AS dietz_return
FROM pnl_net_of_flows NATURAL LEFT JOIN weighted
