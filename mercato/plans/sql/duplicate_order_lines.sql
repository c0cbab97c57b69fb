-- A product on more than one distinct line of the same order.
SELECT order_id, product_id, COUNT(DISTINCT order_item_id) AS line_count
FROM order_item GROUP BY order_id, product_id HAVING COUNT(DISTINCT order_item_id) > 1
