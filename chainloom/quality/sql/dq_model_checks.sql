-- uses: bars_1min, smart_traders
WITH declared (table_name, required) AS (
    VALUES
        ('decode_swaps', ['swap_id', 'pool_address', 'initiator', 'sender']),
        ('balance_deltas', ['address', 'token_address', 'n_transfers']),
        ('trades',
         ['swap_id', 'dex', 'pool_address', 'fee_tier', 'trader', 'amount_in', 'amount_out']),
        ('prices', ['swap_id', 'pool_address', 'token1_per_token0']),
        ('bars_1min', ['bar_id', 'pool_address', 'n_swaps']),
        ('bars_1h', ['bar_id', 'pool_address']),
        ('token_prices_1h', ['token_address', 'price_usd']),
        ('balances', ['balance_id', 'address', 'token_address']),
        ('smart_traders', ['trader_hour_id', 'address', 'n_obs'])
), checked_columns AS (
    SELECT table_name, unnest(required || ['block_timestamp']) AS column_name FROM declared
), all_rows (table_name, content) AS (
    SELECT 'decode_swaps', to_json(t) FROM decode_swaps t
    UNION ALL SELECT 'balance_deltas', to_json(t) FROM balance_deltas t
    UNION ALL SELECT 'trades', to_json(t) FROM trades t
    UNION ALL SELECT 'prices', to_json(t) FROM prices t
    UNION ALL SELECT 'bars_1min', to_json(t) FROM bars_1min t
    UNION ALL SELECT 'bars_1h', to_json(t) FROM bars_1h t
    UNION ALL SELECT 'token_prices_1h', to_json(t) FROM token_prices_1h t
    UNION ALL SELECT 'balances', to_json(t) FROM balances t
    UNION ALL SELECT 'smart_traders', to_json(t) FROM smart_traders t
), frequencies AS (
    SELECT table_name, column_name, content ->> column_name AS cell, count(content) AS n
    FROM checked_columns NATURAL LEFT JOIN all_rows GROUP BY ALL
), results AS (
    SELECT table_name, column_name, 'not_null' AS check_name,
        sum(if(cell IS NULL, n, 0))::BIGINT AS n_failures
    FROM frequencies GROUP BY ALL
    UNION ALL
    SELECT table_name, column_name, 'unique', count(cell) FILTER (n > 1)
    FROM frequencies WHERE ends_with(column_name, '_id') GROUP BY ALL
    UNION ALL
    SELECT table_name, column_name, 'accepted_values', count(*) FILTER (cell <> 'uniswap_v3')
    FROM frequencies WHERE column_name = 'dex' GROUP BY ALL
)
SELECT *, n_failures = 0 AS passed FROM results
