-- uses: effective_traces
SELECT block_number, trace_index, block_timestamp, transaction_hash, trace_type,
    lower(action.from_address) AS from_address, lower(action.to_address) AS to_address,
    action.value AS value_wei, len(trace_address)::INTEGER AS depth
FROM effective_traces
WHERE action.value > 0 AND (action.call_type IS NULL OR action.call_type = 'call')
