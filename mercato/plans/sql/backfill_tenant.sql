-- Orders with legacy NULL tenants assigned to the default tenant 1.
SELECT order_id, CAST(COALESCE(tenant_id, 1) AS BIGINT) AS tenant_id, tenant_id IS NULL AS was_null FROM sales_order
