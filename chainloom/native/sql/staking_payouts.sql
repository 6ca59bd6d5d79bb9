SELECT block_number, make_timestamp(epoch_us(block_timestamp)) AS paid_at,
    unnest(withdrawals, recursive := true)
FROM chain_blocks
