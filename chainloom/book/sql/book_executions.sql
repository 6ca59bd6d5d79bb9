-- uses: unique_book_events
FROM unique_book_events
WHERE kind IN ('fill', 'liquidation') AND market IS NOT NULL AND side IN ('buy', 'sell')
    AND price > 0 AND size > 0
