-- The floor: the first day whose swaps count.
SELECT DATE '2026-09-23' AS day
