-- Equal share of each recognized order's discount per distinct line.
WITH lines AS (
  SELECT DISTINCT order_item_id, order_id, product_id, quantity, unit_price FROM order_item
), counted AS (
  SELECT order_id, COUNT(*) AS n FROM lines GROUP BY order_id
)
SELECT l.order_item_id, l.order_id, l.product_id,
       CAST(l.quantity * l.unit_price AS DECIMAL(19,4)) AS line_total,
       CAST(o.discount_amount AS DOUBLE) / c.n AS discount_share,
       CAST(l.quantity * l.unit_price AS DOUBLE) - CAST(o.discount_amount AS DOUBLE) / c.n AS net_line
FROM lines l JOIN sales_order o ON o.order_id = l.order_id JOIN counted c ON c.order_id = l.order_id
WHERE o.status IN ('PAID', 'SHIPPED')
