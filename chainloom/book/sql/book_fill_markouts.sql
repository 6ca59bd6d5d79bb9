-- uses: book_executions
WITH mids AS (
    SELECT market, make_timestamp(epoch_us(quoted_at)) AS quoted,
        arg_max((best_bid + best_ask)::DOUBLE / 2, quote_id) AS mid
    FROM book_quotes WHERE best_bid > 0 AND best_ask > best_bid GROUP BY ALL
), fills AS (
    SELECT *, event_time + INTERVAL 5 MINUTE AS later, if(side = 'buy', 1e4, -1e4) AS bps
    FROM book_executions WHERE kind = 'fill'
), measured AS (
    SELECT address, f.market,
        a.quoted >= event_time - INTERVAL 5 MINUTE AND b.quoted >= event_time AS is_fresh,
        if(is_fresh, bps * (1 - price / a.mid), NULL) AS edge,
        if(is_fresh, bps * (b.mid / a.mid - 1), NULL) AS markout
    FROM fills f
    ASOF LEFT JOIN mids a ON f.market = a.market AND event_time >= a.quoted
    ASOF LEFT JOIN mids b ON f.market = b.market AND later >= b.quoted
)
SELECT address, market, count(*) AS n_fills, count(markout) AS n_measured, avg(edge) AS edge_bps,
    avg(markout) AS markout_bps,
    n_measured >= 10 AND markout_bps > 3 * stddev_samp(markout) / sqrt(n_measured) AS is_informed
FROM measured
GROUP BY address, market
