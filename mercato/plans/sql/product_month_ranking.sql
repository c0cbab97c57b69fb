-- Monthly product revenue rank, share of the month and growth on the previous month with sales.
WITH lines AS (
  SELECT DISTINCT order_item_id, order_id, product_id, quantity, unit_price FROM order_item
), sales AS (
  SELECT CAST(date_trunc('month', o.order_date) AS DATE) AS month_start, p.product_id, p.sku, p.name,
         CAST(SUM(l.quantity) AS BIGINT) AS units, CAST(SUM(l.quantity * l.unit_price) AS DECIMAL(19,4)) AS revenue
  FROM lines l JOIN sales_order o ON o.order_id = l.order_id JOIN product p ON p.product_id = l.product_id
  WHERE o.status IN ('PAID', 'SHIPPED')
  GROUP BY 1, 2, 3, 4
), ranked AS (
  SELECT *, SUM(revenue) OVER (PARTITION BY month_start) AS month_total,
         LAG(revenue) OVER (PARTITION BY product_id ORDER BY month_start) AS previous_revenue
  FROM sales
)
SELECT month_start, product_id, sku, name, units, revenue,
       CAST(DENSE_RANK() OVER (PARTITION BY month_start ORDER BY revenue DESC) AS INTEGER) AS revenue_rank,
       CASE WHEN month_total <> 0 THEN CAST(revenue AS DOUBLE) / CAST(month_total AS DOUBLE) END AS revenue_share,
       previous_revenue,
       CASE WHEN previous_revenue <> 0
            THEN CAST(revenue - previous_revenue AS DOUBLE) / CAST(previous_revenue AS DOUBLE) END AS mom_growth
FROM ranked
