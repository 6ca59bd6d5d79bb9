-- uses: balance_snapshots
WITH held AS (
    SELECT *, snapshot_date AS day FROM balance_snapshots WHERE balance_raw > 0
), members AS (
    SELECT address, token_address, min(day) AS cohort_date FROM held GROUP BY ALL
), followed AS (
    SELECT *, bool_and(balance IS NOT NULL) OVER (PARTITION BY address, token_address ORDER BY day)
        AS is_unbroken
    FROM members JOIN transfer_days ON day >= cohort_date
    LEFT JOIN held USING (address, token_address, day)
)
SELECT token_address, cohort_date, day AS snapshot_date, count(*) AS cohort_size,
    count(balance) AS n_holding, count(*) FILTER (is_unbroken) AS n_unbroken,
    coalesce(sum(balance), 0) AS held_balance, count(balance) / count(*) AS retention
FROM followed
GROUP BY token_address, cohort_date, day
