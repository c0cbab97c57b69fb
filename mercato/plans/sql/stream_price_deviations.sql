WITH line AS (
  SELECT DISTINCT i.order_item_id, coalesce(o.tenant_id, 1) AS tenant_id, i.product_id, o.order_date, i.quantity, i.unit_price
  FROM order_item i JOIN sales_order o USING (order_id)
), priced AS (
  SELECT l.*, (SELECT arg_max(h.price, (h.valid_from, h.price_history_id)) FROM product_price_history h
               WHERE h.product_id = l.product_id AND h.valid_from <= l.order_date AND (h.valid_to IS NULL OR l.order_date < h.valid_to)) AS list_price
  FROM line l
)
SELECT order_item_id, tenant_id, product_id, order_date, unit_price, list_price,
       CAST(quantity * (list_price - unit_price) AS DECIMAL(19, 4)) AS difference
FROM priced WHERE unit_price <> list_price
