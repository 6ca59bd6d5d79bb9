-- The two series that beta is computed from: each over all the hours that it has.
-- uses: portfolio_returns
SELECT *, logret AS x, btc_logret AS y FROM portfolio_returns
