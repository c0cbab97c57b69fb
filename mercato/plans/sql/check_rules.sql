-- Rows breaking a range, list or JSON rule; a rule on a NULL value passes.
SELECT 'tenant' AS table_name, CAST(tenant_id AS VARCHAR) AS row_key, 'plan_code in list' AS rule FROM tenant WHERE NOT COALESCE(plan_code IN ('STARTER', 'PRO', 'ENTERPRISE'), TRUE)
UNION ALL SELECT 'product' AS table_name, CAST(product_id AS VARCHAR) AS row_key, 'unit_price > 0' AS rule FROM product WHERE NOT COALESCE(unit_price > 0, TRUE)
UNION ALL SELECT 'product' AS table_name, CAST(product_id AS VARCHAR) AS row_key, 'stock_quantity >= 0' AS rule FROM product WHERE NOT COALESCE(stock_quantity >= 0, TRUE)
UNION ALL SELECT 'product' AS table_name, CAST(product_id AS VARCHAR) AS row_key, 'reorder_level >= 0' AS rule FROM product WHERE NOT COALESCE(reorder_level >= 0, TRUE)
UNION ALL SELECT 'product_price_history' AS table_name, CAST(price_history_id AS VARCHAR) AS row_key, 'price > 0' AS rule FROM product_price_history WHERE NOT COALESCE(price > 0, TRUE)
UNION ALL SELECT 'sales_order' AS table_name, CAST(order_id AS VARCHAR) AS row_key, 'status in list' AS rule FROM sales_order WHERE NOT COALESCE(status IN ('PENDING', 'PAID', 'SHIPPED', 'CANCELLED'), TRUE)
UNION ALL SELECT 'sales_order' AS table_name, CAST(order_id AS VARCHAR) AS row_key, 'discount_amount >= 0' AS rule FROM sales_order WHERE NOT COALESCE(discount_amount >= 0, TRUE)
UNION ALL SELECT 'order_item' AS table_name, CAST(order_item_id AS VARCHAR) AS row_key, 'quantity > 0' AS rule FROM (SELECT DISTINCT * FROM order_item) WHERE NOT COALESCE(quantity > 0, TRUE)
UNION ALL SELECT 'order_item' AS table_name, CAST(order_item_id AS VARCHAR) AS row_key, 'unit_price > 0' AS rule FROM (SELECT DISTINCT * FROM order_item) WHERE NOT COALESCE(unit_price > 0, TRUE)
UNION ALL SELECT 'payment' AS table_name, CAST(payment_id AS VARCHAR) AS row_key, 'amount > 0' AS rule FROM (SELECT DISTINCT * FROM payment) WHERE NOT COALESCE(amount > 0, TRUE)
UNION ALL SELECT 'payment' AS table_name, CAST(payment_id AS VARCHAR) AS row_key, 'method in list' AS rule FROM (SELECT DISTINCT * FROM payment) WHERE NOT COALESCE(method IN ('PIX', 'CARD', 'BOLETO', 'TRANSFER'), TRUE)
UNION ALL SELECT 'stock_movement' AS table_name, CAST(movement_id AS VARCHAR) AS row_key, 'movement_type in list' AS rule FROM (SELECT DISTINCT * FROM stock_movement) WHERE NOT COALESCE(movement_type IN ('IN', 'OUT'), TRUE)
UNION ALL SELECT 'stock_movement' AS table_name, CAST(movement_id AS VARCHAR) AS row_key, 'quantity > 0' AS rule FROM (SELECT DISTINCT * FROM stock_movement) WHERE NOT COALESCE(quantity > 0, TRUE)
UNION ALL SELECT 'outbox_event' AS table_name, CAST(event_id AS VARCHAR) AS row_key, 'payload is JSON' AS rule FROM (SELECT DISTINCT * FROM outbox_event) WHERE NOT COALESCE((regexp_matches(regexp_replace(payload, '^\s+|\s+$', '', 'g'), '^(\{.*\}|\[.*\])$', 's') AND json_valid(regexp_replace(payload, '^\s+|\s+$', '', 'g'))), TRUE)
UNION ALL SELECT 'outbox_event' AS table_name, CAST(event_id AS VARCHAR) AS row_key, 'retry_count >= 0' AS rule FROM (SELECT DISTINCT * FROM outbox_event) WHERE NOT COALESCE(retry_count >= 0, TRUE)
UNION ALL SELECT 'idempotency_key' AS table_name, CAST(idempotency_key AS VARCHAR) AS row_key, 'expires_at > created_at' AS rule FROM idempotency_key WHERE NOT COALESCE(expires_at > created_at, TRUE)
