-- Each token's last USD price in each instant in which one of its USDT pools traded.
-- uses: prices
SELECT if(token1_symbol = 'USDT', token0_address, token1_address) AS token_address,
    block_timestamp AS priced_at,
    last(if(token1_symbol = 'USDT', token1_per_token0, token0_per_token1)
         ORDER BY block_number, log_index, transaction_hash) AS mark
FROM prices
WHERE token1_per_token0 > 0 AND 'USDT' IN (token0_symbol, token1_symbol)
GROUP BY ALL
