WITH r AS (SELECT ResourceId, FromDate, ToDate, COALESCE(Efficiency, 0) > 0 AS works, IsException = 1 AS exception
    FROM calendar WHERE ResourceId IS NOT NULL AND ToDate > FromDate),
  days AS (SELECT ResourceId, unnest(generate_series(date_trunc('day', MIN(FromDate)), MAX(ToDate), INTERVAL 1 DAY)) AS t
    FROM r GROUP BY ResourceId),
  times AS (SELECT ResourceId, FromDate AS t FROM r UNION SELECT ResourceId, ToDate FROM r UNION SELECT * FROM days),
  spans AS (SELECT ResourceId, t, LEAD(t) OVER (PARTITION BY ResourceId ORDER BY t) AS u FROM times)
SELECT s.ResourceId, CAST(s.t AS DATE) AS Day, SUM(date_diff('microsecond', s.t, s.u)) / 3.6e9 AS Hours
FROM spans s
WHERE s.u IS NOT NULL
  AND EXISTS (SELECT 1 FROM r WHERE r.ResourceId = s.ResourceId AND works AND r.FromDate <= s.t AND r.ToDate > s.t)
  AND NOT EXISTS (SELECT 1 FROM r WHERE r.ResourceId = s.ResourceId AND NOT works AND exception AND r.FromDate <= s.t AND r.ToDate > s.t)
GROUP BY ALL
