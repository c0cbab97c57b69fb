WITH period AS (
  SELECT *, lag(ends_at) OVER w AS previous_end, lag(price) OVER w AS old_price
  FROM price_timeline WINDOW w AS (PARTITION BY product_id ORDER BY starts_at)
), change AS (
  SELECT product_id, starts_at AS changed_at, old_price, price AS new_price FROM period
  WHERE previous_end = starts_at AND old_price <> price
    AND starts_at BETWEEN TIMESTAMP '2023-01-31' AND TIMESTAMP '2026-12-02'
), line AS (
  SELECT DISTINCT i.order_item_id, i.product_id, o.order_date, i.quantity, i.quantity * i.unit_price AS revenue
  FROM order_item i JOIN sales_order o USING (order_id) WHERE o.status IN ('PAID', 'SHIPPED')
)
SELECT c.product_id, c.changed_at, c.old_price, c.new_price,
       CAST(coalesce(sum(l.quantity) FILTER (l.order_date < c.changed_at), 0) AS BIGINT) AS units_before,
       CAST(coalesce(sum(l.quantity) FILTER (l.order_date >= c.changed_at), 0) AS BIGINT) AS units_after,
       CAST(coalesce(sum(l.revenue) FILTER (l.order_date < c.changed_at), 0) AS DECIMAL(19, 4)) AS revenue_before,
       CAST(coalesce(sum(l.revenue) FILTER (l.order_date >= c.changed_at), 0) AS DECIMAL(19, 4)) AS revenue_after
FROM change c LEFT JOIN line l ON l.product_id = c.product_id
 AND l.order_date >= c.changed_at - INTERVAL 30 DAY AND l.order_date < c.changed_at + INTERVAL 30 DAY
GROUP BY ALL
