-- Both series in the hours that both have.
-- uses: portfolio_returns
SELECT *, logret + 0 * btc_logret AS x, btc_logret + 0 * logret AS y FROM portfolio_returns
