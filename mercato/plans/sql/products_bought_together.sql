WITH bought AS (
    SELECT DISTINCT coalesce(o.tenant_id, 1) AS tenant_id, o.order_id, i.product_id
    FROM sales_order o JOIN order_item i ON i.order_id = o.order_id
    WHERE o.status IN ('PAID', 'SHIPPED')
), sold AS (
    SELECT tenant_id, product_id, count(*) AS orders FROM bought GROUP BY ALL
), totals AS (
    SELECT tenant_id, count(DISTINCT order_id) AS n FROM bought GROUP BY ALL
), pairs AS (
    SELECT a.tenant_id, a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together
    FROM bought a JOIN bought b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY ALL
)
SELECT p.tenant_id, product_a, product_b, orders_together, a.orders AS orders_a, b.orders AS orders_b,
       orders_together::DOUBLE * n / (a.orders::DOUBLE * b.orders) AS lift
FROM pairs p
JOIN sold a ON a.tenant_id = p.tenant_id AND a.product_id = product_a
JOIN sold b ON b.tenant_id = p.tenant_id AND b.product_id = product_b
JOIN totals t ON t.tenant_id = p.tenant_id
