SELECT *, AchievedPerHour / TheoreticalPerHour AS Ratio FROM (
SELECT e.ps_name, e.ps_ver, e.ppr_name, e.ppr_version, e.ERP_WRKCNTR, COUNT(*) AS Operations,
  SUM(produced_qty) / (SUM(date_diff('microsecond', actual_start_time, actual_end_time)) / 3.6e9) AS AchievedPerHour,
  (SELECT MAX(CAST(trim(VAL) AS DOUBLE)) FROM segment_properties p
   WHERE p.name = 'TheoreticalRate' AND p.PS = e.ps_name AND p.PS_VER = e.ps_ver AND p.PPR = e.ppr_name AND p.PPR_VER = e.ppr_version
     AND regexp_full_match(trim(VAL), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND TRY_CAST(trim(VAL) AS DOUBLE) > 0) AS TheoreticalPerHour
FROM entries e
WHERE pom_entry_status_id = 'Complete' AND produced_qty > 0 AND actual_end_time > actual_start_time
  AND ps_name IS NOT NULL AND ps_ver IS NOT NULL AND ppr_name IS NOT NULL AND ppr_version IS NOT NULL
GROUP BY ALL)
