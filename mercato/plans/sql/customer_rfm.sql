-- Recency, frequency, monetary value and NTILE(5) scores over all customers.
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
  SELECT c.customer_id, c.full_name,
         CAST(date_diff('day', CAST(MAX(t.order_date) AS DATE), DATE '2027-01-01') AS INTEGER) AS recency_days,
         COUNT(*) AS frequency, CAST(SUM(t.net) AS DECIMAL(19,4)) AS monetary
  FROM totals t JOIN shopper c ON c.customer_id = t.customer_id
  GROUP BY c.customer_id, c.full_name
)
SELECT customer_id, full_name, recency_days, frequency, monetary,
       CAST(NTILE(5) OVER (ORDER BY recency_days DESC, customer_id) AS INTEGER) AS recency_score,
       CAST(NTILE(5) OVER (ORDER BY frequency, customer_id) AS INTEGER) AS frequency_score,
       CAST(NTILE(5) OVER (ORDER BY monetary, customer_id) AS INTEGER) AS monetary_score
FROM per_customer
