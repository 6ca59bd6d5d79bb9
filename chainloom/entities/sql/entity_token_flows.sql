-- uses: transfer_legs, entity_label_history
WITH tagged AS (
    SELECT DISTINCT l.*, category
    FROM transfer_legs l JOIN entity_label_history USING (address)
    WHERE timestamp_from <= block_timestamp AND ifnull(timestamp_to > block_timestamp, true)
)
SELECT block_timestamp::DATE AS block_date, category, token_address, count(*) AS n_legs,
    count(DISTINCT address) AS n_addresses,
    ifnull(sum(delta_raw) FILTER (direction = 'in'), 0) AS inflow_raw,
    ifnull(-sum(delta_raw) FILTER (direction = 'out'), 0) AS outflow_raw,
    inflow_raw - outflow_raw AS net_raw
FROM tagged
GROUP BY block_date, category, token_address
