-- uses: unique_logs
WITH layouts (event_name, topic0, n_indexed, fields) AS (
    VALUES
        ('Swap', '0xc42079f94a6350d7e6235f29174924f928cc2ac818eb64fed8004e115fbcca67', 2,
         ['sender address', 'recipient address', 'amount0 int', 'amount1 int',
          'sqrt_price_x96 price', 'liquidity uint', 'tick int']),
        ('Mint', '0x7a53080ba414158be7ec69b987b5fb7d07dee101fe85488f0853ae16239d0bde', 3,
         ['owner address', 'tick_lower int', 'tick_upper int', 'sender address',
          'liquidity uint', 'amount0 uint', 'amount1 uint']),
        ('Burn', '0x0c396cd989a39f4459b5fa1aed6a9a8dcdbc45908acfd67e028cd568da98982c', 3,
         ['owner address', 'tick_lower int', 'tick_upper int', 'liquidity uint', 'amount0 uint',
          'amount1 uint']),
        ('Collect', '0x70935338e69775456a85ddef226c395fb668b63fa0115f5f20610b388e6ca9c0', 3,
         ['owner address', 'tick_lower int', 'tick_upper int', 'recipient address',
          'amount0 uint', 'amount1 uint']),
        ('PoolCreated', '0x783cca1c0412dd0d695e784568c96da2e9c22ff989357a2e8b1d9b2b4e6b7118', 3,
         ['token0 address', 'token1 address', 'fee uint', 'tick_spacing int', 'pool address']),
        ('PairCreated', '0x0d3648bd0f6ba80134a33ba9275ac585d9d315f0ad8355cddefde31afa28d0e9', 2,
         ['token0 address', 'token1 address', 'pair address', 'pair_count uint']),
        ('Sync', '0x1c411e9a96e071241c2f21f7726b17ae89e3cab4c78be50e062b03a9fffbbad1', 0,
         ['reserve0 uint', 'reserve1 uint']),
        ('PairSwap', '0xd78ad95fa46c994b6551d0da85fc275fe613ce37657fb8d5e3d130840159d822', 2,
         ['sender address', 'recipient address', 'amount0_in uint', 'amount1_in uint',
          'amount0_out uint', 'amount1_out uint'])
), fields AS (
    SELECT event_name, topic0, n_indexed, generate_subscripts(fields, 1) AS place,
        split_part(unnest(fields), ' ', 1) AS field_name, split_part(unnest(fields), ' ', 2) AS kind
    FROM layouts
), words AS (
    SELECT *,
        CASE WHEN place <= n_indexed THEN substr(topics[place + 1], 3, 64)
             ELSE substr(data, 3 + 64 * (place - n_indexed - 1), 64) END AS raw,
        CASE WHEN regexp_full_match(raw, '[0-9a-fA-F]{64}')
             THEN [('0x' || substr(raw, 1 + 16 * n, 16))::UBIGINT FOR n IN range(4)] END AS limbs
    FROM unique_logs JOIN fields ON topics[1] = topic0
    WHERE removed IS NOT TRUE
), numbers AS (
    SELECT *,
        limbs[3]::HUGEINT - if(kind = 'int' AND limbs[1] >> 63 = 1, 1::HUGEINT << 64, 0) AS high
    FROM words
)
SELECT transaction_hash, log_index, field_name, event_name, block_number, block_timestamp,
    lower(address) AS emitter,
    CASE WHEN kind = 'address' AND limbs IS NOT NULL THEN '0x' || lower(right(raw, 40)) END
        AS address_value,
    CASE WHEN kind IN ('int', 'uint')
         THEN try((high * (1::HUGEINT << 64) + limbs[4])::DECIMAL(38, 0)) END AS number_value,
    CASE WHEN kind = 'price' THEN pow(
        (limbs[1] * pow(2, 192) + limbs[2] * pow(2, 128) + limbs[3] * pow(2, 64) + limbs[4])
        / pow(2, 96), 2) END AS price_value
FROM numbers
