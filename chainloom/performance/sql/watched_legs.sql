-- The watchlist's legs that have an amount, from the floor on.
-- uses: transfer_legs, watchlist
SELECT * FROM transfer_legs NATURAL JOIN listed_tokens SEMI JOIN watchlist USING (address)
WHERE block_timestamp >= '2026-09-23' AND amount IS NOT NULL
