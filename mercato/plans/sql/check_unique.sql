-- Primary and unique key values held by more than one stored row.
SELECT 'tenant' AS table_name, 'tenant_id' AS key_columns, CAST(tenant_id AS VARCHAR) AS key_value, COUNT(*) AS row_count FROM tenant GROUP BY tenant_id HAVING COUNT(*) > 1
UNION ALL SELECT 'tenant', 'tenant_key', tenant_key, COUNT(*) FROM tenant GROUP BY tenant_key HAVING COUNT(*) > 1
UNION ALL SELECT 'category', 'category_id', CAST(category_id AS VARCHAR), COUNT(*) FROM category GROUP BY category_id HAVING COUNT(*) > 1
UNION ALL SELECT 'category', 'name', name, COUNT(*) FROM category GROUP BY name HAVING COUNT(*) > 1
UNION ALL SELECT 'shopper', 'customer_id', CAST(customer_id AS VARCHAR), COUNT(*) FROM shopper GROUP BY customer_id HAVING COUNT(*) > 1
UNION ALL SELECT 'shopper', 'email', lower(rtrim(email, ' ')), COUNT(*) FROM shopper GROUP BY lower(rtrim(email, ' ')) HAVING COUNT(*) > 1
UNION ALL SELECT 'product', 'product_id', CAST(product_id AS VARCHAR), COUNT(*) FROM product GROUP BY product_id HAVING COUNT(*) > 1
UNION ALL SELECT 'product', 'sku', lower(rtrim(sku, ' ')), COUNT(*) FROM product GROUP BY lower(rtrim(sku, ' ')) HAVING COUNT(*) > 1
UNION ALL SELECT 'product_price_history', 'price_history_id', CAST(price_history_id AS VARCHAR), COUNT(*) FROM product_price_history GROUP BY price_history_id HAVING COUNT(*) > 1
UNION ALL SELECT 'sales_order', 'order_id', CAST(order_id AS VARCHAR), COUNT(*) FROM sales_order GROUP BY order_id HAVING COUNT(*) > 1
UNION ALL SELECT 'order_item', 'order_item_id', CAST(order_item_id AS VARCHAR), COUNT(*) FROM order_item GROUP BY order_item_id HAVING COUNT(*) > 1
UNION ALL SELECT 'order_item', 'order_id,product_id', CAST(order_id AS VARCHAR) || '|' || CAST(product_id AS VARCHAR), COUNT(*) FROM order_item GROUP BY order_id, product_id HAVING COUNT(*) > 1
UNION ALL SELECT 'payment', 'payment_id', CAST(payment_id AS VARCHAR), COUNT(*) FROM payment GROUP BY payment_id HAVING COUNT(*) > 1
UNION ALL SELECT 'stock_movement', 'movement_id', CAST(movement_id AS VARCHAR), COUNT(*) FROM stock_movement GROUP BY movement_id HAVING COUNT(*) > 1
UNION ALL SELECT 'outbox_event', 'event_id', event_id, COUNT(*) FROM outbox_event GROUP BY event_id HAVING COUNT(*) > 1
UNION ALL SELECT 'idempotency_key', 'tenant_id,idempotency_key', CAST(tenant_id AS VARCHAR) || '|' || idempotency_key, COUNT(*) FROM idempotency_key GROUP BY tenant_id, idempotency_key HAVING COUNT(*) > 1
