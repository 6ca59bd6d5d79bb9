-- One row per decoded log, with its fields in maps by name.
-- uses: decode_event_table
SELECT transaction_hash, log_index, event_name, block_number, block_timestamp, emitter,
    (block_timestamp, block_number, log_index, transaction_hash) AS chain_order,
    map(list(field_name), list(address_value)) AS addresses,
    map(list(field_name), list(number_value)) AS numbers,
    max(price_value) AS price,
    bool_and(coalesce(address_value, number_value::VARCHAR, price_value::VARCHAR) IS NOT NULL)
        AS is_complete
FROM decode_event_table
GROUP BY ALL
