-- uses: prices, v2_mid_prices
WITH venues AS (
    SELECT *, pool_address AS venue FROM prices
    UNION ALL BY NAME
    SELECT *, pair_address AS venue FROM v2_mid_prices
), observations AS (
    SELECT venue, block_timestamp AS seen_at, block_number, log_index, transaction_hash,
        if(token1_address = usdt.token_address, token0_address, token1_address) AS token_address,
        pow(token1_per_token0, if(token1_address = usdt.token_address, 1, -1)) AS usd
    FROM venues JOIN listed_tokens usdt ON usdt.token_address IN (token0_address, token1_address)
    WHERE usdt.symbol = 'USDT' AND token1_per_token0 > 0
), in_force AS (
    SELECT *, date_trunc('hour', seen_at) + to_hours(unnest(range(6))) AS block_timestamp
    FROM observations
), quotes AS (
    SELECT token_address, block_timestamp, venue, max(seen_at) AS newest,
        last(usd ORDER BY seen_at, block_number, log_index, transaction_hash) AS quote
    FROM in_force
    WHERE block_timestamp <= (SELECT max(seen_at) FROM observations)
    GROUP BY ALL
)
SELECT token_address, block_timestamp, median(quote) AS price_usd, count(*) AS n_venues,
    min(quote) AS low_usd, max(quote) AS high_usd, max(newest) AS newest_at
FROM quotes
GROUP BY ALL
