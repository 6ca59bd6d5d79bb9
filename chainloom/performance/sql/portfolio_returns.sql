-- uses: balances
WITH hourly AS (
    SELECT address, block_timestamp, sum(balance_usd ORDER BY token_address) AS value_usd,
        sum(flow_usd ORDER BY token_address) AS net_flow_usd, sum(turnover_usd) AS turnover_usd,
        count(*) AS n_tokens,
        (SELECT p.price_usd FROM valuation_prices p NATURAL JOIN listed_tokens t
         WHERE t.symbol = 'WBTC' AND p.block_timestamp = b.block_timestamp) AS btc_usd
    FROM balances b
    GROUP BY address, block_timestamp
)
SELECT h.*,
    if(h.value_usd - h.net_flow_usd > 0 AND p.value_usd > 0,
       ln((h.value_usd - h.net_flow_usd) / p.value_usd), NULL) AS logret,
    if(h.value_usd > 0 AND p.value_usd > 0, ln(h.value_usd / p.value_usd), NULL) AS naive_logret,
    if(h.btc_usd > 0 AND p.btc_usd > 0, ln(h.btc_usd / p.btc_usd), NULL) AS btc_logret
FROM hourly h LEFT JOIN hourly p
    ON p.address = h.address AND p.block_timestamp = h.block_timestamp - INTERVAL 1 HOUR
