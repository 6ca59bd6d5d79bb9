-- uses: decode_swaps
SELECT sender AS address, count(*) AS n_swaps, count(*) FILTER (is_routed) AS n_routed,
    count(DISTINCT initiator) FILTER (initiator <> sender) AS n_signers,
    count(DISTINCT pool_address) AS n_pools, count(*) / sum(count(*)) OVER () AS swap_share,
    n_signers >= 2 AS is_router
FROM decode_swaps
WHERE sender IS NOT NULL
GROUP BY sender
