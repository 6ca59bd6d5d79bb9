-- Each fill in turn, with the holding and its average cost after it.
-- uses: real_trades
WITH RECURSIVE fills AS MATERIALIZED (
    SELECT swap_id, trader, token.token_address, token.decimals, t.block_timestamp,
        token.token_address = token_out_address AS is_buy, notional_usd AS money,
        abs(if(token.token_address = token0_address, amount0, amount1))::HUGEINT AS quantity,
        row_number() OVER (PARTITION BY trader, token.token_address ORDER BY chain_order) AS step
    FROM real_trades t
    JOIN decode_swaps USING (swap_id)
    JOIN listed_tokens token
        ON token.token_address = if(token0_is_stable, token1_address, token0_address)
    WHERE token0_is_stable <> token1_is_stable
), walk AS (
    SELECT DISTINCT trader, token_address, 0::BIGINT AS step, 0::HUGEINT AS matched,
        0::DOUBLE AS released, 0::HUGEINT AS holding, 0::DOUBLE AS cost
    FROM fills
    UNION ALL
    SELECT f.trader, f.token_address, f.step, if(is_buy, 0, least(quantity, holding)) AS taken,
        if(taken = 0, 0, cost * (taken / holding)) AS freed,
        holding + if(is_buy, quantity, -taken), cost + if(is_buy, money, -freed)
    FROM walk w JOIN fills f
        ON f.trader = w.trader AND f.token_address = w.token_address AND f.step = w.step + 1
)
SELECT *, sum(if(is_buy, quantity, 0)) OVER steps AS bought, sum(matched) OVER steps AS used
FROM fills NATURAL JOIN walk
WINDOW steps AS (PARTITION BY trader, token_address ORDER BY step)
