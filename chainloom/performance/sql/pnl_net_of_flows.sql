-- uses: flows_valued_asof
WITH midnights AS (
    SELECT address, unnest(generate_series(
        min(block_timestamp)::DATE, (SELECT max(block_timestamp)::DATE + 1 FROM watched_legs),
        INTERVAL 1 DAY)) AS midnight
    FROM watched_legs GROUP BY address
), holdings AS (
    SELECT m.address, midnight, token_address, is_stable,
        sum(delta_raw)::DOUBLE / pow(10, any_value(decimals)) AS held
    FROM midnights m LEFT JOIN watched_legs l
        ON l.address = m.address AND block_timestamp < midnight
    GROUP BY ALL
), worth AS (
    SELECT address, midnight::DATE AS block_date,
        ifnull(sum(held * if(is_stable, 1, mark)), 0) AS start_value_usd
    FROM holdings h ASOF LEFT JOIN marks m
        ON h.token_address = m.token_address AND midnight >= priced_at
    GROUP BY ALL
), flows AS (
    SELECT address, block_timestamp::DATE AS block_date, sum(flow_usd) AS flow,
        count(*) - count(flow_usd) AS unpriced
    FROM flows_valued_asof GROUP BY ALL
)
SELECT address, block_date, start_value_usd,
    lead(start_value_usd) OVER (PARTITION BY address ORDER BY block_date) AS end_value_usd,
    ifnull(flow, 0) AS net_flow_usd, ifnull(unpriced, 0) AS n_unpriced,
    end_value_usd - start_value_usd - net_flow_usd AS pnl_usd
FROM worth NATURAL LEFT JOIN flows
QUALIFY end_value_usd IS NOT NULL
