-- uses: typed_events, listed_tokens
WITH created AS (
    SELECT addresses['pair'] AS pair_address, first(addresses ORDER BY chain_order) AS named
    FROM typed_events WHERE event_name = 'PairCreated' GROUP BY ALL
)
SELECT pair_address, t0 AS token0, t1 AS token1
FROM created
JOIN listed_tokens t0 ON t0.token_address = named['token0']
JOIN listed_tokens t1 ON t1.token_address = named['token1']
