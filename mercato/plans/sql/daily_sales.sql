-- Gross, discount, net, orders, customers and units per day and tenant, 2023-01-01 to 2026-12-31 inclusive.
WITH lines AS (
  SELECT DISTINCT order_item_id, order_id, product_id, quantity, unit_price FROM order_item
), per_order AS (
  SELECT order_id, SUM(quantity * unit_price) AS gross, SUM(quantity) AS units, COUNT(*) AS line_count
  FROM lines GROUP BY order_id
), totals AS (
  SELECT o.order_id, o.customer_id, COALESCE(o.tenant_id, 1) AS tenant_id, o.order_date,
         p.gross, o.discount_amount, p.gross - o.discount_amount AS net, p.units, p.line_count
  FROM sales_order o JOIN per_order p ON p.order_id = o.order_id
  WHERE o.status IN ('PAID', 'SHIPPED')
)
SELECT CAST(order_date AS DATE) AS snapshot_date, CAST(tenant_id AS BIGINT) AS tenant_id,
       CAST(SUM(gross) AS DECIMAL(19,4)) AS gross_revenue, CAST(SUM(discount_amount) AS DECIMAL(19,4)) AS discount_amount,
       CAST(SUM(net) AS DECIMAL(19,4)) AS net_revenue, COUNT(*) AS orders, COUNT(DISTINCT customer_id) AS customers,
       CAST(SUM(units) AS BIGINT) AS units
FROM totals
WHERE order_date >= TIMESTAMP '2023-01-01 00:00:00' AND order_date < TIMESTAMP '2027-01-01 00:00:00'
GROUP BY 1, 2
