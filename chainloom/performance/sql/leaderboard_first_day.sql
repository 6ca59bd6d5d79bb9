SELECT DATE '2026-09-22' AS day
