-- Daily sales per day and tenant over all dates.
WITH lines AS (SELECT DISTINCT order_item_id, order_id, quantity, unit_price FROM order_item),
per_order AS (SELECT order_id, SUM(quantity * unit_price) AS gross, SUM(quantity) AS units FROM lines GROUP BY order_id),
t AS (
  SELECT o.order_id, o.customer_id, COALESCE(o.tenant_id, 1) AS tenant_id, o.order_date, p.gross, o.discount_amount, p.units
  FROM sales_order o JOIN per_order p ON p.order_id = o.order_id WHERE o.status IN ('PAID', 'SHIPPED')
)
SELECT CAST(order_date AS DATE) AS snapshot_date, CAST(tenant_id AS BIGINT) AS tenant_id,
       CAST(SUM(gross) AS DECIMAL(19,4)) AS gross_revenue, CAST(SUM(discount_amount) AS DECIMAL(19,4)) AS discount_amount,
       CAST(SUM(gross) - SUM(discount_amount) AS DECIMAL(19,4)) AS net_revenue, COUNT(*) AS orders,
       COUNT(DISTINCT customer_id) AS customers, CAST(SUM(units) AS BIGINT) AS units
FROM t GROUP BY 1, 2
