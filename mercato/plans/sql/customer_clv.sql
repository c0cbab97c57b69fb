-- Average ticket, active days, annualized value and revenue percentile per customer.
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
  SELECT c.customer_id, c.full_name, COUNT(*) AS orders, CAST(SUM(t.net) AS DECIMAL(19,4)) AS revenue,
         CAST(date_diff('day', CAST(MIN(t.order_date) AS DATE), CAST(MAX(t.order_date) AS DATE)) + 1 AS INTEGER) AS active_days
  FROM totals t JOIN shopper c ON c.customer_id = t.customer_id
  GROUP BY c.customer_id, c.full_name
)
SELECT customer_id, full_name, orders, CAST(revenue AS DOUBLE) / orders AS avg_ticket, revenue, active_days,
       CAST(revenue * 365 AS DOUBLE) / active_days AS estimated_annual_clv,
       PERCENT_RANK() OVER (ORDER BY revenue) AS revenue_percentile
FROM per_customer
