-- Orders, distinct customers, net revenue and units per calendar month.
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
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month_start,
       COUNT(*) AS orders, COUNT(DISTINCT customer_id) AS customers,
       CAST(SUM(net) AS DECIMAL(19,4)) AS net_revenue, CAST(SUM(units) AS BIGINT) AS units_sold
FROM totals GROUP BY 1
