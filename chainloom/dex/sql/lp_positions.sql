-- uses: typed_events, unique_transactions, listed_pools
SELECT emitter AS pool_address, coalesce(lower(from_address), addresses['owner']) AS provider,
    numbers['tick_lower']::INTEGER AS tick_lower, numbers['tick_upper']::INTEGER AS tick_upper,
    sum(CASE event_name WHEN 'Mint' THEN numbers['liquidity']
                        WHEN 'Burn' THEN -numbers['liquidity'] ELSE 0 END) AS liquidity,
    sum(if(event_name = 'Mint', numbers['amount0'], 0)) AS deposited0,
    sum(if(event_name = 'Mint', numbers['amount1'], 0)) AS deposited1,
    sum(if(event_name = 'Burn', numbers['amount0'], 0)) AS withdrawn0,
    sum(if(event_name = 'Burn', numbers['amount1'], 0)) AS withdrawn1,
    sum(if(event_name = 'Collect', numbers['amount0'], 0)) AS collected0,
    sum(if(event_name = 'Collect', numbers['amount1'], 0)) AS collected1,
    count(*) AS n_events, min(e.block_timestamp) AS first_event_at,
    max(e.block_timestamp) AS last_event_at, liquidity > 0 AS is_open
FROM typed_events e LEFT JOIN unique_transactions USING (transaction_hash)
WHERE event_name IN ('Mint', 'Burn', 'Collect') AND is_complete
    AND emitter IN (SELECT pool_address FROM listed_pools)
    AND abs(numbers['tick_lower']) <= 887272 AND abs(numbers['tick_upper']) <= 887272
GROUP BY 1, 2, 3, 4
