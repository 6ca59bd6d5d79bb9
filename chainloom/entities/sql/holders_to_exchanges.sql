-- uses: deposit_address_labels, balance_snapshots
WITH exchanges AS (
    SELECT address FROM entity_labels_current WHERE category = 'exchange'
    UNION SELECT address FROM deposit_address_labels
), sent AS (
    SELECT *, block_timestamp::DATE AS block_date FROM transfer_legs
    WHERE delta_raw < 0 AND counterparty IN (FROM exchanges) AND address NOT IN (FROM exchanges)
), held_before AS (
    SELECT address, token_address, block_date, block_date - snapshot_date AS days_ago
    FROM (SELECT DISTINCT address, token_address, block_date FROM sent)
    JOIN balance_snapshots USING (address, token_address)
    WHERE balance_raw > 0 AND snapshot_date < block_date
    QUALIFY days_ago = row_number() OVER (
        PARTITION BY address, token_address, block_date ORDER BY snapshot_date DESC
    )
), streaks AS (
    SELECT address, token_address, block_date, count(*) AS days FROM held_before GROUP BY ALL
)
SELECT block_date, token_address, ifnull(days, 0)::INTEGER AS days_held, count(*) AS n_transfers,
    count(DISTINCT address) AS n_senders, -sum(amount) AS amount
FROM sent NATURAL LEFT JOIN streaks
GROUP BY ALL
