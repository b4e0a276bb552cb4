SELECT pom_order_pk, pom_order_id, COALESCE(matl_def_id, '') AS matl_def_id, COALESCE(ppr_name, '') AS ppr_name,
  COALESCE(ppr_version, '') AS ppr_version,
  COALESCE(actual_start_time, TIMESTAMP '1900-01-01') AS actual_start_time,
  COALESCE(actual_end_time, TIMESTAMP '1900-01-01') AS actual_end_time,
  COALESCE(release_date, TIMESTAMP '1900-01-01') AS release_date,
  COALESCE(due_date, TIMESTAMP '1900-01-01') AS due_date,
  COALESCE(LatestStartTime, TIMESTAMP '1900-01-01') AS LatestStartTime,
  COALESCE(estimated_start_time, TIMESTAMP '1900-01-01') AS estimated_start_time,
  COALESCE(estimated_end_time, TIMESTAMP '1900-01-01') AS estimated_end_time,
  COALESCE(pom_matl_qty, 0.0) AS pom_matl_qty, COALESCE(initial_qty, 0.0) AS initial_qty,
  COALESCE(produced_qty, 0.0) AS produced_qty, COALESCE(scrapped_qty, 0.0) AS scrapped_qty,
  COALESCE(pom_order_status_id, '') AS pom_order_status_id, COALESCE(pom_order_family_id, '') AS pom_order_family_id,
  COALESCE(pom_order_type_id, '') AS pom_order_type_id, COALESCE(ERP_ID, '') AS ERP_ID
FROM mes_orders
