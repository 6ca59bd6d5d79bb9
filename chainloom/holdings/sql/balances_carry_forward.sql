-- uses: transfer_legs, watchlist
WITH legs AS (
    SELECT *, block_timestamp::DATE AS day
    FROM transfer_legs SEMI JOIN watchlist USING (address) WHERE delta_raw IS NOT NULL
), days AS (
    SELECT unnest(generate_series(DATE '2026-09-23', max(day), INTERVAL 1 DAY))::DATE AS block_date
    FROM legs
)
SELECT block_date, address, token_address,
    sum(if(day < block_date, legs.delta_raw, 0)) AS opening_raw,
    sum(if(day = block_date, legs.delta_raw, 0)) AS delta_raw, sum(legs.delta_raw) AS closing_raw
FROM legs JOIN days ON day <= block_date
GROUP BY ALL
