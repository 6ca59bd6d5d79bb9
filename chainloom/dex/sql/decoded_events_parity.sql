-- uses: decode_swaps
WITH theirs AS (
    SELECT DISTINCT transaction_hash, log_index, lower(address) AS pool,
        make_timestamp(epoch_us(block_timestamp))::DATE AS day,
        CASE WHEN try(json_type(args, '$[*]')) = list_resize(['VARCHAR'], 7, 'VARCHAR')
             THEN json_extract_string(args, '$[*]') END AS said
    FROM decoded_events
    WHERE removed IS NOT TRUE AND starts_with(event_signature, 'Swap(') AND day >= '2026-09-23'
        AND lower(address) IN (SELECT pool_address FROM listed_pools)
), ours AS (
    SELECT * FROM decode_swaps
    WHERE (pool_address, block_timestamp::DATE) IN (SELECT (pool, day) FROM theirs)
), compared AS (
    SELECT *, concat_ws(',',
        if(sender = lower(said[1]), NULL, 'sender'),
        if(recipient = lower(said[2]), NULL, 'recipient'),
        if(amount0::VARCHAR = said[3], NULL, 'amount0'),
        if(amount1::VARCHAR = said[4], NULL, 'amount1'),
        if(liquidity::VARCHAR = said[6], NULL, 'liquidity'),
        if(tick::VARCHAR = said[7], NULL, 'tick')) AS names
    FROM ours FULL JOIN theirs USING (transaction_hash, log_index)
)
SELECT transaction_hash, log_index, coalesce(pool_address, pool) AS pool_address,
    CASE WHEN pool IS NULL THEN 'only_ours' WHEN swap_id IS NULL THEN 'only_theirs'
         WHEN said IS NULL THEN 'unreadable' WHEN names = '' THEN 'equal' ELSE 'differs' END
        AS status,
    if(status = 'differs', names, NULL) AS differing_fields
FROM compared
