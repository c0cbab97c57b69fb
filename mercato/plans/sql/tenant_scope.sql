-- Orders of tenant 2 as the row filter shows them (a NULL tenant counts as 1).
SELECT order_id, customer_id, order_date, status, discount_amount, tenant_id
FROM sales_order WHERE COALESCE(tenant_id, 1) = 2
