-- Each order-book event once, with its time as a UTC wall-clock value.
SELECT DISTINCT * REPLACE (
    make_timestamp(epoch_us(event_time)) AS event_time, lower(address) AS address
)
FROM book_events
