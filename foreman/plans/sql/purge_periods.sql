SELECT * FROM periods
WHERE ToDate IS NULL OR ToDate >= TIMESTAMP '2026-06-29 00:00:00' - INTERVAL 5 DAY
