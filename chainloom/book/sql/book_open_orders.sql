-- uses: book_orders
SELECT order_id, address, market, side, price,
    (size - ifnull(filled, 0))::DECIMAL(28, 6) AS remaining, placed_at,
    row_number() OVER queue AS queue_position,
    (sum(remaining) OVER queue - remaining)::DECIMAL(28, 6) AS size_ahead
FROM book_orders
WHERE cancelled_at IS NULL AND remaining > 0
WINDOW queue AS (PARTITION BY market, side, price ORDER BY event_id)
