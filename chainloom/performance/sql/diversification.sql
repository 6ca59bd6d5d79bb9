-- uses: balances
WITH weighted AS (
    SELECT *, balance_usd / sum(balance_usd) OVER (PARTITION BY address, block_timestamp) AS weight
    FROM balances NATURAL JOIN listed_tokens WHERE balance_usd > 0
)
SELECT address, block_timestamp, count(*) AS n_positions, sum(balance_usd) AS long_value_usd,
    sum(weight * weight) AS concentration, max(weight) AS top_weight,
    sum(if(is_stable, weight, 0)) AS stable_weight
FROM weighted
GROUP BY ALL
