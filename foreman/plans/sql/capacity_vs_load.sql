-- uses: workcenter_load, resource_capacity_by_day
SELECT l.Workcenter, l.DueWeek, l.LoadDays * 24 AS LoadHours, COALESCE(c.h, 0.0) AS CapacityHours, LoadHours / NULLIF(c.h, 0) AS Utilisation
FROM workcenter_load l LEFT JOIN (
  SELECT w.Workcenter, w.DueWeek, SUM(d.Hours) AS h FROM workcenter_load w
  JOIN primary_resources p ON p.Name = w.Workcenter
  JOIN resource_capacity_by_day d ON d.ResourceId = p.Id AND d.Day BETWEEN w.DueWeek AND w.DueWeek + 6
  GROUP BY ALL) c ON c.Workcenter = l.Workcenter AND c.DueWeek = l.DueWeek
