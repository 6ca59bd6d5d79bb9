-- uses: earliest_day as first_day, valuation_prices, hourly_account_equity as balances
-- uses: pairwise_beta_samples as beta_samples, smart_traders
SELECT * EXCLUDE (n_tokens) RENAME (block_timestamp AS hour_start) FROM smart_traders
