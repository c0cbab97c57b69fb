-- One settling payment per recognized order with lines.
WITH lines AS (
  SELECT DISTINCT order_item_id, order_id, quantity, unit_price FROM order_item
), per_order AS (
  SELECT order_id, SUM(quantity * unit_price) AS gross FROM lines GROUP BY order_id
)
SELECT o.order_id, o.order_date + INTERVAL 30 MINUTE AS paid_at,
       CAST(p.gross - o.discount_amount AS DECIMAL(19,4)) AS amount,
       CASE WHEN o.order_id % 2 = 0 THEN 'CARD' ELSE 'PIX' END AS method,
       'PAY-' || CAST(o.order_id AS VARCHAR) AS external_reference
FROM sales_order o JOIN per_order p ON p.order_id = o.order_id
WHERE o.status IN ('PAID', 'SHIPPED')
