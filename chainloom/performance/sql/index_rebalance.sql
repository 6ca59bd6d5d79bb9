-- uses: index_members
WITH shares AS (
    SELECT rebalanced_at, token_address, n_members,
        balance_usd / sum(balance_usd) OVER (PARTITION BY rebalanced_at, address) AS share
    FROM index_members JOIN balances USING (address)
    WHERE block_timestamp = rebalanced_at AND balance_usd > 0
), today AS (
    SELECT rebalanced_at, token_address, count(*) AS n, sum(share / n_members) AS weight
    FROM shares GROUP BY ALL
), yesterday AS (
    SELECT rebalanced_at + INTERVAL 1 DAY AS rebalanced_at, token_address, weight AS old FROM today
)
SELECT rebalanced_at, token_address, ifnull(n, 0) AS n_holders, ifnull(weight, 0) AS target_weight,
    ifnull(old, 0) AS previous_weight, target_weight - previous_weight AS weight_change
FROM today NATURAL FULL JOIN yesterday
WHERE rebalanced_at IN (SELECT block_timestamp FROM smart_signers_hourly)
