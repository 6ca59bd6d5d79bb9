-- uses: resting_spans, book_executions
WITH traded AS (
    SELECT market, event_time, arg_max(price, event_id)::DOUBLE AS last_price
    FROM book_executions GROUP BY ALL
), judged AS (
    SELECT o.address, o.market, 10000 * abs(b.last_price / a.last_price - 1) AS drift, EXISTS (
        FROM resting_spans e
        WHERE (e.address, e.market, e.side, e.price) = (o.address, o.market, o.side, o.price)
            AND (e.placed_at, e.event_id) < (o.placed_at, o.event_id) AND e.ended_at > o.placed_at
    ) AS is_tranche
    FROM resting_spans o
    ASOF LEFT JOIN traded a ON o.market = a.market AND o.placed_at >= a.event_time
    ASOF LEFT JOIN traded b ON o.market = b.market AND o.ended_at >= b.event_time
)
SELECT address, market, count(*) AS n_orders, count(*) FILTER (drift >= 5) AS n_held,
    n_held / n_orders AS held_share, avg(drift) AS mean_drift_bps,
    count(*) FILTER (is_tranche) AS n_tranches, n_tranches / n_orders AS tranche_share,
    n_orders >= 10 AND held_share >= 0.25 AND tranche_share >= 0.05 AS is_hysteretic
FROM judged
GROUP BY address, market
