-- uses: beta_samples
WITH in_window AS (
    SELECT * REPLACE (block_timestamp + to_hours(unnest(range(24))) AS block_timestamp)
    FROM beta_samples
), stats AS (
    SELECT address, block_timestamp, count(logret) AS n_obs, exp(sum(logret)) - 1 AS gain,
        exp(sum(btc_logret)) - 1 AS btc_gain, count(x) * sum(x * y) - sum(x) * sum(y) AS together,
        count(x) * sum(y * y) - sum(y) * sum(y) AS apart, avg(logret) AS mean,
        var_samp(logret) AS v, avg(if(logret >= 0, 0, logret * logret)) AS d,
        sum(turnover_usd) AS turnover_24
    FROM in_window
    GROUP BY ALL
)
SELECT address || strftime(block_timestamp, '-%Y-%m-%dT%H') AS trader_hour_id, block_timestamp,
    address, value_usd, net_flow_usd, n_tokens, btc_usd, logret, btc_logret, n_obs,
    gain AS geometric_return_24, btc_gain AS btc_return_24,
    if(abs(apart) < 1e-12, NULL, together / apart) AS beta_24,
    gain - ifnull(beta_24, 0) * btc_gain AS alpha_24,
    if(v < 1e-18, NULL, mean * sqrt(24 / v)) AS sharpe_24,
    if(d < 1e-18, NULL, mean * sqrt(24 / d)) AS sortino_24,
    if(value_usd = 0, NULL, turnover_24 / abs(value_usd)) AS turnover_ratio_24,
    turnover_usd, turnover_24
FROM portfolio_returns JOIN stats USING (address, block_timestamp)
