-- Gross, discount, net, units and line count per recognized order with lines.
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
SELECT order_id, customer_id, CAST(tenant_id AS BIGINT) AS tenant_id, order_date,
       CAST(gross AS DECIMAL(19,4)) AS gross, CAST(discount_amount AS DECIMAL(19,4)) AS discount_amount,
       CAST(net AS DECIMAL(19,4)) AS net, CAST(units AS BIGINT) AS units, CAST(line_count AS BIGINT) AS line_count
FROM totals
