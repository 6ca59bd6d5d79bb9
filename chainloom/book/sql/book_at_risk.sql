-- uses: book_executions
WITH days AS (
    SELECT unnest(generate_series(
        min(event_time)::DATE, max(event_time)::DATE, INTERVAL 1 DAY
    ))::DATE AS event_date
    FROM unique_book_events
), funded AS (
    SELECT address, event_date, ifnull(sum(
        CASE kind WHEN 'deposit' THEN amount_usd WHEN 'withdraw' THEN -amount_usd END), 0) AS funds
    FROM days JOIN unique_book_events ON event_time::DATE <= event_date GROUP BY ALL
), so_far AS (
    SELECT *, if(side = 'buy', size, -size)::DECIMAL(20, 6) AS signed,
        first(price) OVER (PARTITION BY market, event_date ORDER BY event_time DESC, event_id DESC)
            AS mark
    FROM days JOIN book_executions ON event_time::DATE <= event_date
), positions AS (
    SELECT address, event_date, market, sum(signed * mark) AS worth, sum(signed * price) AS paid
    FROM so_far GROUP BY ALL
)
SELECT address, event_date, (funds + ifnull(sum(worth - paid), 0))::DOUBLE AS equity_usd,
    ifnull(sum(abs(worth)), 0)::DOUBLE AS gross_usd, ifnull(sum(worth), 0)::DOUBLE AS net_usd,
    if(equity_usd > 0, gross_usd / equity_usd, NULL) AS leverage,
    gross_usd > 0 AND equity_usd < 0.05 * gross_usd AS at_risk
FROM funded NATURAL LEFT JOIN positions
GROUP BY address, event_date, funds
