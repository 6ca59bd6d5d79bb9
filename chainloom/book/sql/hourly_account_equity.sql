-- uses: book_executions
WITH hours AS (
    SELECT unnest(generate_series(
        date_trunc('hour', min(event_time)), max(event_time), INTERVAL 1 HOUR
    )) AS block_timestamp
    FROM unique_book_events
), marks_by_hour AS (
    SELECT block_timestamp, market, last(price ORDER BY event_time, event_id) AS mark
    FROM hours JOIN book_executions ON date_trunc('hour', event_time) <= block_timestamp
    GROUP BY ALL
), so_far AS (
    SELECT *, date_trunc('hour', event_time) = block_timestamp AS is_new,
        CASE kind WHEN 'deposit' THEN amount_usd WHEN 'withdraw' THEN -amount_usd END AS funds,
        CASE WHEN event_id IN (SELECT event_id FROM book_executions)
             THEN if(side = 'buy', size, -size)::DECIMAL(19, 6) END AS signed
    FROM hours JOIN unique_book_events ON date_trunc('hour', event_time) <= block_timestamp
)
SELECT address, block_timestamp,
    sum(coalesce(funds, signed * mark - signed * price, 0))::DOUBLE AS balance_usd,
    ifnull(sum(funds) FILTER (is_new), 0)::DOUBLE AS flow_usd,
    ifnull(sum(abs(signed) * price) FILTER (is_new), 0)::DOUBLE AS turnover_usd,
    'margin' AS token_address
FROM so_far LEFT JOIN marks_by_hour USING (block_timestamp, market)
GROUP BY address, block_timestamp
