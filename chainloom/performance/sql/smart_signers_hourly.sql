-- uses: hourly_signer_deltas as balance_deltas, carried_prices as valuation_prices
-- uses: pairwise_beta_samples as beta_samples, smart_traders
SELECT * FROM smart_traders
