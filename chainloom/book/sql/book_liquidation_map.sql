-- uses: book_at_risk
WITH accounts AS (
    FROM book_at_risk QUALIFY event_date = max(event_date) OVER ()
), marked AS (
    SELECT *, first(price) OVER (PARTITION BY market ORDER BY event_time DESC, event_id DESC)
        AS mark
    FROM book_executions
), positions AS (
    SELECT address, market,
        sum(if(side = 'buy', size, -size)::DECIMAL(20, 6) * mark)::DOUBLE AS worth
    FROM marked GROUP BY ALL HAVING worth <> 0
), room AS (
    SELECT *, greatest(equity_usd - 0.05 * gross_usd, 0) / abs(worth - 0.05 * abs(worth)) AS move
    FROM positions JOIN accounts USING (address)
)
SELECT market, if(worth > 0, 'long', 'short') AS position_side,
    if(worth < 0 OR move < 1, floor(100 * move), NULL)::BIGINT AS move_percent, count(*) AS n_accounts,
    sum(abs(worth)) AS notional_usd
FROM room
GROUP BY ALL
