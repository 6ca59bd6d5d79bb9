-- uses: bars_of_both_grains
SELECT pool_address || strftime(block_timestamp, '-%Y-%m-%dT%H:%M:%S') AS bar_id, * EXCLUDE (grain)
FROM bars_of_both_grains
WHERE grain = 'minute'
