-- uses: book_orders
SELECT o.order_id, address, market, o.side, o.size, placed_at, cancelled_at,
    count(*) AS n_opposite_fills, sum(f.size)::DECIMAL(28, 6) AS opposite_size
FROM book_orders o JOIN unique_book_events f USING (address, market)
WHERE filled IS NULL AND cancelled_at <= placed_at + INTERVAL 5 SECOND
    AND f.kind = 'fill' AND f.side = if(o.side = 'buy', 'sell', 'buy') AND f.size > 0
    AND f.event_time BETWEEN placed_at AND cancelled_at
GROUP BY ALL
HAVING o.size >= 10 * opposite_size
