-- uses: portfolio_returns
WITH sizes AS (
    SELECT token_address, block_timestamp + INTERVAL 1 HOUR AS block_timestamp,
        price_usd AS price_before, sum(balance_usd) AS size
    FROM balances NATURAL JOIN listed_tokens WHERE balance_usd > 0 AND NOT is_stable GROUP BY ALL
), basket AS (
    SELECT block_timestamp, ln(nullif(weighted_avg(price_usd / price_before, size), 0)) AS y
    FROM sizes NATURAL JOIN token_prices_1h GROUP BY ALL
), fitted AS (
    SELECT address, count(*) AS n, exp(sum(logret)) - 1 AS total_return,
        exp(sum(y)) - 1 AS basket_return,
        if(var_pop(y) < 1e-15, NULL, covar_pop(logret, y) / var_pop(y)) AS beta
    FROM portfolio_returns NATURAL JOIN basket WHERE logret + y IS NOT NULL GROUP BY ALL
)
SELECT address, ifnull(n, 0) AS n_obs, total_return, basket_return, beta,
    total_return - ifnull(beta, 0) * basket_return AS alpha
FROM (SELECT DISTINCT address FROM portfolio_returns) NATURAL LEFT JOIN fitted
