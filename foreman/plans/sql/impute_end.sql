SELECT pom_entry_pk, actual_start_time, actual_end_time,
  COALESCE(actual_end_time, actual_start_time + INTERVAL 6 HOUR) AS EndTime,
  actual_end_time IS NULL AND actual_start_time IS NOT NULL AS Imputed
FROM entries
