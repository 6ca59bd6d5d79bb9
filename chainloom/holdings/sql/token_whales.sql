-- uses: transfer_legs, listed_pools
WITH holders AS (
    SELECT token_address, address, decimals, sum(delta_raw) AS balance_raw
    FROM transfer_legs NATURAL JOIN listed_tokens
    WHERE address <> '0x' || repeat('0', 40)
        AND address NOT IN (SELECT pool_address FROM listed_pools)
    GROUP BY ALL HAVING balance_raw > 0
)
SELECT token_address, address,
    rank() OVER (PARTITION BY token_address ORDER BY balance_raw DESC) AS holder_rank,
    count(*) OVER (PARTITION BY token_address) AS n_holders, balance_raw,
    balance_raw::DOUBLE / pow(10, decimals) AS balance,
    balance_raw::DOUBLE / sum(balance_raw::DOUBLE) OVER (PARTITION BY token_address) AS share
FROM holders
QUALIFY holder_rank <= ceil(n_holders / 100)
