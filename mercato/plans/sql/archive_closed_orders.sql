WITH lines AS (
    SELECT order_id, count(*) AS n, sum(quantity * unit_price) AS gross
    FROM (SELECT DISTINCT ON (order_item_id) * FROM order_item) GROUP BY order_id
), paid AS (
    SELECT order_id, count(*) AS n, sum(amount) AS amount
    FROM (SELECT DISTINCT ON (payment_id) * FROM payment) GROUP BY order_id
), moved AS (
    SELECT order_id, count(*) AS n FROM (SELECT DISTINCT ON (movement_id) * FROM stock_movement) GROUP BY order_id
)
SELECT o.order_id, coalesce(o.tenant_id, 1) AS tenant_id, o.order_date, o.status, coalesce(l.n, 0) AS line_count,
       coalesce(p.n, 0) AS payment_count, coalesce(m.n, 0) AS movement_count
FROM (SELECT DISTINCT * FROM sales_order) o
LEFT JOIN lines l ON l.order_id = o.order_id
LEFT JOIN paid p ON p.order_id = o.order_id
LEFT JOIN moved m ON m.order_id = o.order_id
WHERE o.order_date < TIMESTAMP '2025-01-01'
  AND (o.status = 'CANCELLED'
       OR o.status = 'SHIPPED' AND (l.order_id IS NULL OR coalesce(p.amount, 0) >= l.gross - o.discount_amount))
