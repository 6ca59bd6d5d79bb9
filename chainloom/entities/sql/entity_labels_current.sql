-- uses: entity_tags_normalize
WITH votes AS (
    FROM entity_tags_normalize
    QUALIFY polled_at = max(polled_at) OVER (PARTITION BY provider, address)
        AND category IS NOT NULL
)
SELECT address, category, min(entity_name) AS entity_name, avg(confidence) AS confidence,
    count(*) AS n_votes, (sum(count(*)) OVER (PARTITION BY address))::BIGINT AS n_providers
FROM votes
GROUP BY address, category
QUALIFY row_number() OVER (PARTITION BY address ORDER BY n_votes DESC, category) = 1
