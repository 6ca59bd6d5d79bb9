-- uses: portfolio_returns
SELECT address, block_timestamp, count(logret) OVER day AS n_obs,
    stddev_samp(logret) OVER day * sqrt(24) AS sigma_24,
    stddev_samp(btc_logret) OVER day * sqrt(24) AS btc_sigma_24,
    if(n_obs > 1, 1 - exp(quantile_cont(logret, 0.05) OVER day), NULL) AS var_95,
    if(value_usd > 0, var_95 * value_usd, NULL) AS var_95_usd
FROM portfolio_returns
WINDOW day AS (PARTITION BY address ORDER BY block_timestamp ROWS 23 PRECEDING)
