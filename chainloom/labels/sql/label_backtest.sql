-- uses: label_validity_intervals
WITH outcomes AS (
    SELECT q.address, q.block_timestamp, later.block_timestamp AS later_hour,
        later.geometric_return_24 AS gain, unnest(['smart', 'whale', 'active']) AS label
    FROM quantile_labels q JOIN smart_traders later
        ON later.address = q.address AND later.block_timestamp = q.block_timestamp + INTERVAL 24 HOUR
    WHERE later.geometric_return_24 IS NOT NULL
), held AS (
    SELECT address, label, timestamp_from + to_hours(unnest(range(n_hours))) AS held_in
    FROM label_validity_intervals
), sided AS (
    SELECT o.*, a.held_in IS NOT NULL AS is_held, b.held_in IS NOT NULL AS is_kept
    FROM outcomes o
    LEFT JOIN held a ON a.address = o.address AND a.label = o.label AND a.held_in = block_timestamp
    LEFT JOIN held b ON b.address = o.address AND b.label = o.label AND b.held_in = later_hour
), compared AS (
    SELECT block_timestamp, label,
        count(*) FILTER (is_held) AS n_labelled, count(*) FILTER (NOT is_held) AS n_others,
        avg(gain) FILTER (is_held) AS mean_labelled, avg(gain) FILTER (NOT is_held) AS mean_others,
        median(gain) FILTER (is_held) AS median_labelled,
        median(gain) FILTER (NOT is_held) AS median_others,
        sqrt(var_samp(gain) FILTER (is_held) / n_labelled
            + var_samp(gain) FILTER (NOT is_held) / n_others) AS error,
        count(*) FILTER (is_held AND is_kept) AS n_kept
    FROM sided GROUP BY block_timestamp, label
)
SELECT * EXCLUDE (error, n_kept),
    if(error >= 1e-6, (mean_labelled - mean_others) / error, NULL) AS t_statistic, n_kept
FROM compared
