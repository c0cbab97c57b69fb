-- Customers making up the first 80% of net revenue (the one crossing 80% included).
WITH lines AS (
  SELECT DISTINCT order_item_id, order_id, product_id, quantity, unit_price FROM order_item
), per_order AS (
  SELECT order_id, SUM(quantity * unit_price) AS gross, SUM(quantity) AS units, COUNT(*) AS line_count
  FROM lines GROUP BY order_id
), totals AS (
  SELECT o.order_id, o.customer_id, COALESCE(o.tenant_id, 1) AS tenant_id, o.order_date,
         p.gross, o.discount_amount, p.gross - o.discount_amount AS net, p.units, p.line_count
  FROM sales_order o JOIN per_order p ON p.order_id = o.order_id
  WHERE o.status IN ('PAID', 'SHIPPED')
), per_customer AS (
  SELECT c.customer_id, c.full_name, CAST(SUM(t.net) AS DECIMAL(19,4)) AS revenue
  FROM totals t JOIN shopper c ON c.customer_id = t.customer_id
  GROUP BY c.customer_id, c.full_name
), running AS (
  SELECT *, SUM(revenue) OVER (ORDER BY revenue DESC, customer_id ROWS UNBOUNDED PRECEDING) AS run,
         SUM(revenue) OVER () AS total
  FROM per_customer
)
SELECT customer_id, full_name, revenue,
       CASE WHEN total <> 0 THEN CAST(run AS DOUBLE) / CAST(total AS DOUBLE) END AS cumulative_share
FROM running WHERE 5 * (run - revenue) < 4 * total
