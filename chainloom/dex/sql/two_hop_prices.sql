-- uses: bars_1h
WITH quotes AS (
    SELECT block_timestamp, pool_address, n_swaps, token0_address AS token_address,
        token0_symbol AS symbol, token1_symbol AS against, close AS rate
    FROM bars_1h WHERE close > 0
    UNION ALL
    SELECT block_timestamp, pool_address, n_swaps, token1_address, token1_symbol, token0_symbol,
        1 / close
    FROM bars_1h WHERE close > 0
), weth AS (
    SELECT block_timestamp, first(rate ORDER BY n_swaps DESC, pool_address) AS weth_usd
    FROM quotes WHERE symbol = 'WETH' AND against = 'USDT' GROUP BY ALL
)
SELECT token_address, block_timestamp, symbol, pool_address, if(against = 'USDT', 1, 2) AS hops,
    if(against = 'USDT', rate, rate * weth_usd) AS price_usd
FROM quotes LEFT JOIN weth USING (block_timestamp)
WHERE symbol IS DISTINCT FROM 'USDT'
    AND (against = 'USDT' OR against = 'WETH' AND weth_usd IS NOT NULL)
QUALIFY row_number() OVER (
    PARTITION BY token_address, block_timestamp ORDER BY n_swaps DESC, pool_address
) = 1
