-- Stands in for first_day where all history counts.
SELECT DATE '1970-01-01' AS day
