-- uses: resting_spans
WITH instants AS (
    SELECT DISTINCT address, market, unnest([placed_at, ended_at]) AS instant FROM resting_spans
), stretches AS (
    SELECT *, epoch(lead(instant) OVER (PARTITION BY address, market ORDER BY instant) - instant)
        AS seconds
    FROM instants
), quoted AS (
    SELECT address, market, instant, seconds, count(*) AS resting, count(DISTINCT side) AS sides
    FROM stretches JOIN resting_spans USING (address, market)
    WHERE placed_at <= instant AND instant < ended_at
    GROUP BY ALL
)
SELECT address, market, sum(seconds) AS quoted_seconds,
    sum(if(sides = 2, seconds, 0)) AS two_sided_seconds,
    two_sided_seconds / quoted_seconds AS two_sided_share, max(resting) AS max_resting,
    two_sided_share >= 0.25 AND max_resting >= 4 AS is_market_maker
FROM quoted
GROUP BY address, market
