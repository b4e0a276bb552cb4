SELECT pom_entry_pk, fixed_duration, fixed_duration_uom_id,
  COALESCE(CASE WHEN fixed_duration_uom_id = 's' THEN fixed_duration / 60 / 60 / 24
                WHEN fixed_duration_uom_id = 'min' THEN fixed_duration / 60 / 24
                WHEN fixed_duration_uom_id = 'hour' THEN fixed_duration / 24
                WHEN fixed_duration_uom_id = 'day' THEN fixed_duration
                ELSE fixed_duration / 24 END, 0) AS FixedDurationDays
FROM entries
