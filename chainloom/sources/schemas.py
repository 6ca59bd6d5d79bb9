"""Explicit schemas for the raw tables. Schema inference is never used."""

SOURCE_SCHEMAS = {
    "chain_logs": """
        block_number BIGINT, block_timestamp TIMESTAMP, block_hash STRING,
        transaction_hash STRING, transaction_index BIGINT, log_index BIGINT, address STRING,
        topics ARRAY<STRING>, data STRING, removed BOOLEAN, loaded_at TIMESTAMP
    """,
    "chain_transactions": """
        transaction_hash STRING, block_number BIGINT, block_timestamp TIMESTAMP,
        transaction_index BIGINT, from_address STRING, to_address STRING, value DECIMAL(38, 0),
        gas BIGINT, input STRING, loaded_at TIMESTAMP
    """,
    "token_transfers": """
        block_number BIGINT, block_timestamp TIMESTAMP, transaction_hash STRING, log_index BIGINT,
        address STRING, event_type STRING, from_address STRING, to_address STRING,
        token_id STRING, quantity STRING, removed BOOLEAN, loaded_at TIMESTAMP
    """,
    "chain_blocks": """
        block_number BIGINT, block_timestamp TIMESTAMP, block_hash STRING, miner STRING,
        gas_limit BIGINT, gas_used BIGINT, base_fee_per_gas BIGINT,
        withdrawals ARRAY<STRUCT<
            withdrawal_index: BIGINT, validator_index: BIGINT, address: STRING, amount: BIGINT
        >>
    """,
    "chain_receipts": """
        transaction_hash STRING, block_number BIGINT, block_timestamp TIMESTAMP, status INT,
        gas_used BIGINT, cumulative_gas_used BIGINT, effective_gas_price BIGINT,
        contract_address STRING
    """,
    "chain_traces": """
        block_number BIGINT, block_timestamp TIMESTAMP, trace_index BIGINT,
        transaction_hash STRING, trace_type STRING, trace_address ARRAY<BIGINT>,
        action STRUCT<
            from_address: STRING, to_address: STRING, call_type: STRING, value: DECIMAL(38, 0)
        >,
        error STRING
    """,
    "decoded_events": """
        block_number BIGINT, block_timestamp TIMESTAMP, transaction_hash STRING, log_index BIGINT,
        address STRING, event_signature STRING, args STRING, removed BOOLEAN
    """,
    "accounts_state": """
        block_number BIGINT, block_timestamp TIMESTAMP, address STRING, balance DECIMAL(38, 0),
        nonce BIGINT, is_contract BOOLEAN
    """,
    "entity_tags": """
        record_id BIGINT, provider STRING, address STRING, polled_at TIMESTAMP, category STRING,
        entity_name STRING, confidence DOUBLE, note STRING
    """,
    "book_events": """
        event_id BIGINT, event_time TIMESTAMP, address STRING, kind STRING, market STRING,
        order_id BIGINT, side STRING, price DECIMAL(18, 6), size DECIMAL(18, 6),
        amount_usd DECIMAL(18, 6)
    """,
    "book_quotes": """
        quote_id BIGINT, quoted_at TIMESTAMP, market STRING, best_bid DECIMAL(18, 6),
        best_ask DECIMAL(18, 6)
    """,
    "token_whitelist": "token_address STRING, symbol STRING, decimals INT, is_stable BOOLEAN",
    "pool_whitelist": """
        pool_address STRING, pool_name STRING, fee_tier INT, token_a_address STRING,
        token_b_address STRING
    """,
}

# Deduplication keys. Rows may be delivered more than once; rows sharing a key are exact duplicates.
SOURCE_KEYS = {
    "chain_logs": ["transaction_hash", "log_index"],
    "chain_transactions": ["transaction_hash"],
    "token_transfers": ["transaction_hash", "log_index"],
    "chain_receipts": ["transaction_hash"],
    "chain_traces": ["block_number", "trace_index"],
    "decoded_events": ["transaction_hash", "log_index"],
    "accounts_state": ["block_number", "address"],
    "entity_tags": ["record_id"],
    "book_events": ["event_id"],
    "book_quotes": ["quote_id"],
}
