-- uses: quantile_labels
WITH judged AS (
    SELECT address, block_timestamp,
        CASE WHEN (n_obs >= 12) IS NOT TRUE THEN 'history'
             WHEN (value_usd > 1) IS NOT TRUE THEN 'size'
             WHEN (activity_rank >= 0.5) IS NOT TRUE THEN 'activity'
             WHEN (alpha_24 > 0.0001) IS NOT TRUE THEN 'alpha'
             WHEN (beta_24 BETWEEN -0.8 AND 0.8) IS NOT TRUE THEN 'beta'
             WHEN (sharpe_24 >= 0.5) IS NOT TRUE THEN 'sharpe' END AS failed_test
    FROM smart_traders NATURAL LEFT JOIN quantile_labels
)
SELECT address, block_timestamp, failed_test IS NULL AS is_smart, failed_test FROM judged
