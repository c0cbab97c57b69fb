-- One OUT movement per distinct line of a recognized order.
SELECT l.order_item_id, l.product_id, l.order_id, 'OUT' AS movement_type, l.quantity, o.order_date AS occurred_at
FROM (SELECT DISTINCT * FROM order_item) l JOIN sales_order o ON o.order_id = l.order_id
WHERE o.status IN ('PAID', 'SHIPPED')
