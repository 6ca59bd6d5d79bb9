-- uses: unique_book_events
WITH first_places AS (
    FROM unique_book_events WHERE kind = 'place' AND order_id IS NOT NULL
    QUALIFY event_id = min(event_id) OVER (PARTITION BY order_id)
), fills AS (
    SELECT order_id, ifnull(sum(size), 0) AS filled
    FROM unique_book_events WHERE kind = 'fill' GROUP BY ALL
), cancels AS (
    SELECT order_id, min(event_time) AS cancelled_at
    FROM unique_book_events WHERE kind = 'cancel' GROUP BY ALL
)
SELECT order_id, event_id, address, market, side, price, size, event_time AS placed_at, filled,
    cancelled_at
FROM first_places NATURAL LEFT JOIN fills NATURAL LEFT JOIN cancels
WHERE market IS NOT NULL AND side IN ('buy', 'sell') AND price > 0 AND size > 0
