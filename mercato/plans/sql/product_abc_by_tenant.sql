-- A/B/C class per sold product inside each tenant.
WITH lines AS (
  SELECT DISTINCT order_item_id, order_id, product_id, quantity, unit_price FROM order_item
), sales AS (
  SELECT COALESCE(o.tenant_id, 1) AS tenant_id, p.product_id,
         CAST(SUM(l.quantity * l.unit_price) AS DECIMAL(19,4)) AS revenue, CAST(SUM(l.quantity) AS BIGINT) AS units
  FROM lines l JOIN sales_order o ON o.order_id = l.order_id
  JOIN product p ON p.product_id = l.product_id AND COALESCE(p.tenant_id, 1) = COALESCE(o.tenant_id, 1)
  WHERE o.status IN ('PAID', 'SHIPPED')
  GROUP BY 1, 2
), running AS (
  SELECT *, SUM(revenue) OVER (PARTITION BY tenant_id ORDER BY revenue DESC, product_id ROWS UNBOUNDED PRECEDING) AS run,
         SUM(revenue) OVER (PARTITION BY tenant_id) AS total
  FROM sales
)
SELECT CAST(tenant_id AS BIGINT) AS tenant_id, product_id, revenue, units,
       CASE WHEN total <> 0 THEN CAST(run AS DOUBLE) / CAST(total AS DOUBLE) END AS cumulative_share,
       CASE WHEN 5 * run <= 4 * total THEN 'A' WHEN 20 * run <= 19 * total THEN 'B' ELSE 'C' END AS abc_class
FROM running
