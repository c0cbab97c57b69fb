-- Due, paid and outstanding per order, any status.
WITH lines AS (
  SELECT DISTINCT order_item_id, order_id, quantity, unit_price FROM order_item
), due AS (
  SELECT order_id, SUM(quantity * unit_price) AS gross FROM lines GROUP BY order_id
), paid AS (
  SELECT order_id, SUM(amount) AS paid FROM (SELECT DISTINCT * FROM payment) GROUP BY order_id
)
SELECT o.order_id, o.status, CAST(d.gross - o.discount_amount AS DECIMAL(19,4)) AS due,
       CAST(COALESCE(p.paid, 0) AS DECIMAL(19,4)) AS paid,
       CAST(d.gross - o.discount_amount - COALESCE(p.paid, 0) AS DECIMAL(19,4)) AS outstanding
FROM sales_order o LEFT JOIN due d ON d.order_id = o.order_id LEFT JOIN paid p ON p.order_id = o.order_id
