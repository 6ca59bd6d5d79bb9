-- uses: staking_payouts
WITH totals AS (
    SELECT lower(address) AS address, count(*) AS n_withdrawals,
        count(DISTINCT validator_index) AS n_validators,
        ifnull(sum(amount), 0)::DECIMAL(38, 0) AS total_gwei, min(paid_at) AS first_paid_at,
        max(paid_at) AS last_paid_at
    FROM staking_payouts WHERE address IS NOT NULL GROUP BY ALL
)
SELECT *, total_gwei / nullif(sum(total_gwei) OVER (), 0) AS share,
    rank() OVER (ORDER BY total_gwei DESC) AS size_rank
FROM totals
