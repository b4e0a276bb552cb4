SELECT e.pom_entry_id AS OperationName, e.ERP_WRKCNTR AS Equipment,
  CASE WHEN regexp_full_match(trim(p.VAL), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
       THEN CAST(trim(p.VAL) AS DOUBLE) END AS UnitsPerHour
FROM entries e JOIN segment_properties p
  ON p.PS = e.ps_name AND p.PS_VER = e.ps_ver AND p.PPR = e.ppr_name AND p.PPR_VER = e.ppr_version
WHERE p.name = 'TheoreticalRate'
