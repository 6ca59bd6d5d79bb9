-- uses: book_executions
SELECT market, date_trunc('hour', event_time) AS hour_start,
    price - price % greatest(pow(10, floor(log10(price)) - 2), 1e-6)::DECIMAL(18, 6) AS price_level,
    if(side = 'sell', 'long', 'short') AS position_side, count(*) AS n_liquidations,
    count(DISTINCT address) AS n_addresses, sum(size)::DECIMAL(28, 6) AS total_size,
    sum(price::DOUBLE * size) AS notional_usd
FROM book_executions
WHERE kind = 'liquidation'
GROUP BY ALL
