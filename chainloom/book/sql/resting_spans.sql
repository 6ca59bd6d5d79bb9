-- uses: book_orders
WITH progress AS (
    SELECT order_id, event_time,
        sum(size) OVER (PARTITION BY order_id ORDER BY event_time, event_id) AS so_far
    FROM unique_book_events WHERE kind = 'fill'
), ended AS (
    SELECT *, least(
        cancelled_at,
        (SELECT min(event_time) FROM progress p WHERE p.order_id = o.order_id AND so_far >= o.size),
        (SELECT max(event_time) FROM unique_book_events)
    ) AS ended_at
    FROM book_orders o
)
FROM ended WHERE ended_at > placed_at
