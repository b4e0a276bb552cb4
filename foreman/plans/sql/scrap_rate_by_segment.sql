SELECT ps_name, COUNT(*) AS Operations, COALESCE(SUM(initial_qty), 0) AS InitialQty,
  COALESCE(SUM(scrapped_qty), 0) AS ScrappedQty,
  CASE WHEN COALESCE(SUM(initial_qty), 0) <> 0 THEN COALESCE(SUM(scrapped_qty), 0) / SUM(initial_qty) END AS ScrapRate
FROM entries WHERE pom_entry_status_id = 'Complete' AND ps_name IS NOT NULL GROUP BY ps_name
