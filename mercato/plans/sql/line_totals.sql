-- Exact line total of every distinct order line.
WITH lines AS (
  SELECT DISTINCT order_item_id, order_id, product_id, quantity, unit_price FROM order_item
)
SELECT order_item_id, order_id, product_id, quantity, unit_price,
       CAST(quantity * unit_price AS DECIMAL(19,4)) AS line_total
FROM lines
