SELECT provider, lower(trim(t.address, ' ')) AS address,
    make_timestamp(epoch_us(t.polled_at)) AS polled_at, record_id,
    nullif(regexp_replace(lower(trim(category, ' ')), '[-_ ]+', '_', 'g'), '') AS category,
    nullif(trim(entity_name, ' '), '') AS entity_name, confidence
FROM entity_tags t
WHERE regexp_full_match(lower(trim(t.address, ' ')), '0x[0-9a-f]{40}')
QUALIFY row_number() OVER (
    PARTITION BY provider, lower(trim(t.address, ' ')), t.polled_at ORDER BY record_id DESC
) = 1
