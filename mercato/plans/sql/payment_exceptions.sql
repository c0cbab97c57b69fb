-- Orders whose payments disagree with their status or amount, one row per issue.
WITH lines AS (
  SELECT DISTINCT order_item_id, order_id, quantity, unit_price FROM order_item
), due AS (
  SELECT order_id, SUM(quantity * unit_price) AS gross FROM lines GROUP BY order_id
), paid AS (
  SELECT order_id, SUM(amount) AS paid, COUNT(*) AS n FROM (SELECT DISTINCT * FROM payment) GROUP BY order_id
), bal AS (
  SELECT o.order_id, o.status, CAST(d.gross - o.discount_amount AS DECIMAL(19,4)) AS due,
         CAST(COALESCE(p.paid, 0) AS DECIMAL(19,4)) AS paid, p.n
  FROM sales_order o LEFT JOIN due d ON d.order_id = o.order_id LEFT JOIN paid p ON p.order_id = o.order_id
)
SELECT order_id, 'OVERPAID' AS issue, status, due, paid FROM bal WHERE due IS NOT NULL AND paid > due
UNION ALL SELECT order_id, 'UNPAID', status, due, paid FROM bal WHERE status IN ('PAID', 'SHIPPED') AND paid = 0 AND n IS NULL
UNION ALL SELECT order_id, 'PARTLY_PAID', status, due, paid FROM bal WHERE status IN ('PAID', 'SHIPPED') AND due IS NOT NULL AND paid > 0 AND paid < due
UNION ALL SELECT order_id, 'PAID_BUT_CANCELLED', status, due, paid FROM bal WHERE status = 'CANCELLED' AND paid > 0
