WITH keyed AS (
    SELECT customer_id, min(customer_id) OVER (PARTITION BY coalesce(tenant_id, 1), lower(rtrim(email, ' '))) AS remaining_id
    FROM shopper
)
SELECT customer_id, remaining_id,
       CASE WHEN customer_id = remaining_id THEN 0
            ELSE (SELECT count(*) FROM sales_order o WHERE o.customer_id = keyed.customer_id) END AS moved_orders
FROM keyed
