-- Net revenue against money collected per tenant and order month.
WITH lines AS (
  SELECT DISTINCT order_item_id, order_id, quantity, unit_price FROM order_item
), per_order AS (
  SELECT order_id, SUM(quantity * unit_price) AS gross FROM lines GROUP BY order_id
), paid AS (
  SELECT order_id, SUM(amount) AS paid FROM (SELECT DISTINCT * FROM payment) GROUP BY order_id
), totals AS (
  SELECT COALESCE(o.tenant_id, 1) AS tenant_id, CAST(date_trunc('month', o.order_date) AS DATE) AS month_start,
         p.gross - o.discount_amount AS net, COALESCE(pd.paid, 0) AS collected
  FROM sales_order o JOIN per_order p ON p.order_id = o.order_id LEFT JOIN paid pd ON pd.order_id = o.order_id
  WHERE o.status IN ('PAID', 'SHIPPED')
)
SELECT CAST(tenant_id AS BIGINT) AS tenant_id, month_start, CAST(SUM(net) AS DECIMAL(19,4)) AS net_revenue,
       CAST(SUM(collected) AS DECIMAL(19,4)) AS collected, CAST(SUM(net) - SUM(collected) AS DECIMAL(19,4)) AS outstanding,
       COUNT(*) FILTER (WHERE collected < net) AS unpaid_orders
FROM totals GROUP BY 1, 2
