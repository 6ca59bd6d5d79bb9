-- uses: wallet_moves
SELECT sender AS address, receiver AS linked FROM wallet_moves
UNION
SELECT receiver, sender FROM wallet_moves
