-- List price valid at each distinct order line's order time (latest valid_from, then highest id).
WITH lines AS (
  SELECT DISTINCT i.order_item_id, i.product_id, o.order_date
  FROM order_item i JOIN sales_order o ON o.order_id = i.order_id
), matched AS (
  SELECT l.order_item_id, h.price,
         ROW_NUMBER() OVER (PARTITION BY l.order_item_id ORDER BY h.valid_from DESC, h.price_history_id DESC) AS r
  FROM lines l JOIN (SELECT DISTINCT * FROM product_price_history) h
    ON h.product_id = l.product_id AND h.valid_from <= l.order_date AND (h.valid_to IS NULL OR l.order_date < h.valid_to)
)
SELECT l.order_item_id, l.product_id, l.order_date, CAST(m.price AS DECIMAL(19,4)) AS list_price
FROM lines l LEFT JOIN matched m ON m.order_item_id = l.order_item_id AND m.r = 1
