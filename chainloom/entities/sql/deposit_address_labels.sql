-- uses: transfer_legs, entity_labels_current
WITH untagged AS (
    SELECT address, list(DISTINCT counterparty) FILTER (direction = 'out') AS receivers,
        count(DISTINCT counterparty) FILTER (direction = 'in') AS n_depositors,
        count(*) FILTER (direction = 'out') AS n_sweeps,
        min(block_timestamp) FILTER (direction = 'out') AS timestamp_from
    FROM transfer_legs ANTI JOIN entity_labels_current USING (address)
    WHERE delta_raw <> 0 AND counterparty <> address
    GROUP BY ALL
)
SELECT u.address, e.address AS exchange_address, entity_name, n_depositors, n_sweeps, timestamp_from
FROM untagged u JOIN entity_labels_current e ON receivers = [e.address]
WHERE category = 'exchange' AND n_depositors > 0
