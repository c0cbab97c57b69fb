WITH bought AS (
  SELECT DISTINCT coalesce(tenant_id, 1) AS tenant_id, customer_id, CAST(order_date AS DATE) AS day
  FROM sales_order WHERE status IN ('PAID', 'SHIPPED') AND order_id IN (SELECT order_id FROM order_item)
)
SELECT b.tenant_id, CAST(d.day AS DATE) AS snapshot_date, w.window_days, count(DISTINCT b.customer_id) AS customers
FROM range(TIMESTAMP '2023-01-01', TIMESTAMP '2027-01-01', INTERVAL 1 DAY) AS d(day)
CROSS JOIN (VALUES (7), (30), (90), (365)) AS w(window_days)
JOIN bought b ON b.day <= CAST(d.day AS DATE) AND b.day > CAST(d.day AS DATE) - w.window_days
GROUP BY ALL
