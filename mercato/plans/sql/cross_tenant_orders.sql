-- Orders whose tenant differs from their customer's (NULL tenant read as 1).
SELECT o.order_id, CAST(COALESCE(o.tenant_id, 1) AS BIGINT) AS order_tenant_id,
       CAST(COALESCE(c.tenant_id, 1) AS BIGINT) AS customer_tenant_id
FROM sales_order o JOIN shopper c ON c.customer_id = o.customer_id
WHERE COALESCE(o.tenant_id, 1) <> COALESCE(c.tenant_id, 1)
