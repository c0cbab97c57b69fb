-- Share of each first-purchase monthly cohort buying again N months later.
WITH customer_months AS (
  SELECT customer_id, list(DISTINCT date_trunc('month', order_date)) AS months
  FROM sales_order WHERE status IN ('PAID', 'SHIPPED') GROUP BY ALL
), sizes AS (
  SELECT list_min(months) AS first_month, count(*) AS n FROM customer_months GROUP BY ALL
), returns AS (
  SELECT list_min(months) AS first_month, unnest(months) AS active_month FROM customer_months
)
SELECT CAST(first_month AS DATE) AS cohort_month,
       CAST(datediff('month', first_month, active_month) AS INTEGER) AS month_number,
       count(*) AS active_customers, any_value(n) AS cohort_size,
       CAST(((count(*) * 20000 + any_value(n)) // (2 * any_value(n))) / 10000.0 AS DECIMAL(9,4)) AS retention_rate
FROM returns JOIN sizes USING (first_month)
GROUP BY first_month, active_month
