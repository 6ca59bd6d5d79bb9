-- uses: real_trades
WITH judged AS (
    SELECT trader, notional_usd, EXISTS (
        FROM real_trades b
        WHERE b.trader = a.trader AND b.pool_address = a.pool_address
            AND b.token_in_address = a.token_out_address AND b.chain_order > a.chain_order
            AND b.block_timestamp <= a.block_timestamp + INTERVAL 600 SECOND
            AND abs(b.amount_in - a.amount_out) <= 0.01 * a.amount_out
    ) AS is_reversed
    FROM real_trades a
)
SELECT trader, count(*) AS n_trades, count(*) FILTER (is_reversed) AS n_reversed,
    n_reversed / n_trades AS reversed_share,
    ifnull(sum(notional_usd) FILTER (is_reversed), 0) AS reversed_usd,
    n_reversed >= 3 AND reversed_share >= 0.25 AS is_wash
FROM judged
GROUP BY trader
HAVING n_reversed > 0
