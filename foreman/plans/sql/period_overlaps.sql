SELECT a.Id, b.Id AS OtherId, a.ResourceId, GREATEST(a.FromDate, b.FromDate) AS OverlapStart,
  CASE WHEN a.ToDate IS NULL AND b.ToDate IS NULL THEN NULL
       ELSE LEAST(COALESCE(a.ToDate, b.ToDate), COALESCE(b.ToDate, a.ToDate)) END AS OverlapEnd
FROM periods a JOIN periods b ON a.ResourceId = b.ResourceId AND a.Id < b.Id
WHERE a.FromDate < COALESCE(b.ToDate, TIMESTAMP '9999-12-31') AND b.FromDate < COALESCE(a.ToDate, TIMESTAMP '9999-12-31')
