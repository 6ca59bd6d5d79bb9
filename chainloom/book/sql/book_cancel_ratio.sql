-- uses: book_orders
SELECT address, count(*) AS n_orders, count(cancelled_at) AS n_cancelled, count(filled) AS n_filled,
    n_cancelled / n_orders AS cancel_ratio,
    median(greatest(epoch_us(cancelled_at) - epoch_us(placed_at), 0) / 1000)
        FILTER (cancelled_at IS NOT NULL) AS median_life_ms,
    n_orders >= 100 AND cancel_ratio >= 0.9 AS is_high_frequency
FROM book_orders
GROUP BY address
