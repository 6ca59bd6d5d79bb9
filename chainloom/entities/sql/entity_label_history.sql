-- uses: entity_tags_normalize
WITH ended AS (
    SELECT *, (
        SELECT min(b.polled_at) FROM entity_tags_normalize b
        WHERE b.provider = a.provider AND b.address = a.address AND b.polled_at > a.polled_at
            AND (b.category, b.entity_name) IS DISTINCT FROM (a.category, a.entity_name)
    ) AS timestamp_to
    FROM entity_tags_normalize a
)
SELECT provider, address, min(polled_at) AS timestamp_from, timestamp_to, category, entity_name,
    count(*) AS n_polls
FROM ended
WHERE category IS NOT NULL
GROUP BY ALL
