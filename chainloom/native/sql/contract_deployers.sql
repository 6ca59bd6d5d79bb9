-- uses: effective_traces, unique_logs
SELECT lower(action.from_address) AS creator,
    count(DISTINCT lower(action.to_address)) AS n_contracts,
    bool_or(len(trace_address) > 0) AS is_factory, min(t.block_timestamp) AS first_created_at,
    max(t.block_timestamp) AS last_created_at,
    count(DISTINCT l.transaction_hash || '-' || l.log_index) AS n_logs
FROM effective_traces t
LEFT JOIN unique_logs l ON lower(l.address) = lower(action.to_address) AND removed IS NOT TRUE
WHERE trace_type = 'create' AND action.from_address IS NOT NULL AND action.to_address IS NOT NULL
GROUP BY ALL
