SELECT lower(token_address) AS token_address, symbol, decimals, is_stable FROM token_whitelist
