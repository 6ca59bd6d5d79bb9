-- uses: typed_events, listed_pools
SELECT addresses['pool'] AS pool_address, emitter AS factory_address,
    addresses['token0'] AS token0_address, addresses['token1'] AS token1_address,
    try_cast(numbers['fee'] AS INTEGER) AS fee_tier,
    try_cast(numbers['tick_spacing'] AS INTEGER) AS tick_spacing, block_timestamp AS created_at,
    addresses['pool'] IN (SELECT pool_address FROM listed_pools) AS is_listed,
    (SELECT count(*) FROM typed_events s
     WHERE s.event_name = 'Swap' AND s.emitter = c.addresses['pool']) AS n_swaps
FROM typed_events c
WHERE event_name = 'PoolCreated' AND addresses['pool'] IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY addresses['pool'] ORDER BY chain_order) = 1
