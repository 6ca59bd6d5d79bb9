-- uses: unique_book_events
WITH windowed AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, event_time) - to_minutes(unnest([0, 15, 30, 45]))
        AS window_start
    FROM unique_book_events WHERE kind IN ('place', 'cancel', 'fill')
)
SELECT address, window_start, count(*) FILTER (kind = 'place') AS n_placed,
    count(*) FILTER (kind = 'cancel') AS n_cancelled, count(*) FILTER (kind = 'fill') AS n_fills,
    ifnull(sum(price::DOUBLE * size) FILTER (kind = 'fill'), 0) AS filled_usd,
    n_cancelled / nullif(n_placed, 0) AS cancel_ratio,
    count(*) FILTER (kind = 'place' AND side = 'buy') / nullif(n_placed, 0) AS buy_share
FROM windowed
GROUP BY address, window_start
