-- uses: wallet_links
WITH RECURSIVE weights AS (
    SELECT address, linked, 1 / count(*) OVER (PARTITION BY address) AS weight
    FROM wallet_links ANTI JOIN entity_labels_current USING (address)
    UNION ALL
    SELECT address, address, 1 FROM entity_labels_current
), scores (step, address, category, score) AS (
    SELECT 0, address, category, 1::DOUBLE FROM entity_labels_current
    UNION ALL
    SELECT step + 1, w.address, category, sum(score * weight)
    FROM scores s JOIN weights w ON linked = s.address WHERE step < 10 GROUP BY ALL
)
SELECT address, category, arg_max(score, step) AS score, min(step) AS hops
FROM scores ANTI JOIN entity_labels_current USING (address)
GROUP BY ALL
