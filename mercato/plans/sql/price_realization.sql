-- Sale revenue against list revenue at the list price valid at order time, per product and month.
WITH lines AS (
  SELECT DISTINCT i.order_item_id, i.product_id, i.quantity, i.unit_price, o.order_date
  FROM order_item i JOIN sales_order o ON o.order_id = i.order_id
  WHERE o.status IN ('PAID', 'SHIPPED')
), matched AS (
  SELECT l.order_item_id, h.price,
         ROW_NUMBER() OVER (PARTITION BY l.order_item_id ORDER BY h.valid_from DESC, h.price_history_id DESC) AS r
  FROM lines l JOIN (SELECT DISTINCT * FROM product_price_history) h
    ON h.product_id = l.product_id AND h.valid_from <= l.order_date AND (h.valid_to IS NULL OR l.order_date < h.valid_to)
), priced AS (
  SELECT l.*, m.price AS list_price FROM lines l LEFT JOIN matched m ON m.order_item_id = l.order_item_id AND m.r = 1
)
SELECT product_id, CAST(date_trunc('month', order_date) AS DATE) AS month_start, CAST(SUM(quantity) AS BIGINT) AS units,
       CAST(COALESCE(SUM(quantity * unit_price) FILTER (WHERE list_price IS NOT NULL), 0) AS DECIMAL(19,4)) AS sale_revenue,
       CAST(COALESCE(SUM(quantity * list_price) FILTER (WHERE list_price IS NOT NULL), 0) AS DECIMAL(19,4)) AS list_revenue,
       CAST(SUM(quantity * unit_price) FILTER (WHERE list_price IS NOT NULL) AS DOUBLE)
         / NULLIF(CAST(SUM(quantity * list_price) FILTER (WHERE list_price IS NOT NULL) AS DOUBLE), 0) AS realization,
       COUNT(*) FILTER (WHERE list_price IS NULL) AS unpriced_lines
FROM priced GROUP BY 1, 2
