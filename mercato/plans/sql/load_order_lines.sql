-- Kept order lines: order exists, positive quantity and price, lowest line id of its order and product.
WITH lines AS (SELECT DISTINCT * FROM order_item),
first_line AS (SELECT order_id, product_id, MIN(order_item_id) AS first_id FROM lines GROUP BY 1, 2)
SELECT l.order_item_id, l.order_id, l.product_id, CAST(COALESCE(o.tenant_id, 1) AS BIGINT) AS tenant_id, o.order_date,
       o.status, l.quantity, l.unit_price, CAST(l.quantity * l.unit_price AS DECIMAL(19,4)) AS line_total
FROM lines l JOIN sales_order o ON o.order_id = l.order_id
JOIN first_line f ON f.order_id = l.order_id AND f.product_id = l.product_id
WHERE l.quantity > 0 AND l.unit_price > 0 AND l.order_item_id = f.first_id
