SELECT w.pom_order_pk, w.pom_order_id, w.ERP_ID,
  EXISTS (SELECT 1 FROM mes_orders o
          WHERE lower(regexp_replace(o.pom_order_id, '^\s+|\s+$', '', 'g'))
              = lower(regexp_replace(w.ERP_ID, '^\s+|\s+$', '', 'g'))) AS NearMatch
FROM mes_orders w
WHERE w.ERP_ID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM mes_orders o WHERE o.pom_order_id = w.ERP_ID)
