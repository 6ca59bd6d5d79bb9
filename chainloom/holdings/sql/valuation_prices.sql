-- The prices at which balances are valued: those of the very hour.
-- uses: token_prices_1h
SELECT block_timestamp, token_address, price_usd FROM token_prices_1h
