-- uses: wallet_links
WITH RECURSIVE reach (address, other) AS (
    SELECT address, address FROM wallet_links
    UNION
    SELECT r.address, linked FROM reach r JOIN wallet_links l ON l.address = other
)
SELECT address, min(other) AS cluster_id, count(*) AS cluster_size,
    (SELECT count(*) FROM wallet_links l WHERE l.address = reach.address) AS n_links
FROM reach
GROUP BY address
