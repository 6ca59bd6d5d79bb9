-- uses: balance_deltas, valuation_prices
WITH slots AS (
    SELECT address, token_address,
        unnest(generate_series(first_hour, last_hour, INTERVAL 1 HOUR)) AS block_timestamp
    FROM (SELECT DISTINCT address, token_address FROM balance_deltas),
        (SELECT min(block_timestamp) AS first_hour, max(block_timestamp) AS last_hour
         FROM balance_deltas)
), filled AS (
    SELECT * REPLACE (coalesce(delta_raw, 0) AS delta_raw, coalesce(n_transfers, 0) AS n_transfers)
    FROM slots NATURAL LEFT JOIN balance_deltas
)
SELECT address || '-' || token_address || strftime(block_timestamp, '-%Y-%m-%dT%H') AS balance_id,
    block_timestamp, address, token_address, symbol, decimals,
    sum(delta_raw) OVER (PARTITION BY address, token_address ORDER BY block_timestamp)
        AS balance_raw,
    balance_raw::DOUBLE / pow(10, decimals) AS balance, price_usd,
    balance * price_usd AS balance_usd,
    delta_raw::DOUBLE / pow(10, decimals) * price_usd AS flow_usd, abs(flow_usd) AS turnover_usd,
    delta_raw, n_transfers
FROM filled NATURAL JOIN listed_tokens NATURAL LEFT JOIN valuation_prices
