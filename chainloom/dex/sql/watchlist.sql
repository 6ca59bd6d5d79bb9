-- uses: decode_swaps
SELECT sender AS address FROM decode_swaps WHERE sender IS NOT NULL
UNION
SELECT recipient FROM decode_swaps WHERE recipient IS NOT NULL
