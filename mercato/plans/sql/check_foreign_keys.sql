-- Child rows whose non-NULL reference finds no parent row.
SELECT 'shopper' AS child_table, 'tenant_id' AS child_column, CAST(c.customer_id AS VARCHAR) AS row_key, CAST(c.tenant_id AS BIGINT) AS missing_value FROM shopper c WHERE c.tenant_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM tenant p WHERE p.tenant_id = c.tenant_id)
UNION ALL SELECT 'product' AS child_table, 'tenant_id' AS child_column, CAST(c.product_id AS VARCHAR) AS row_key, CAST(c.tenant_id AS BIGINT) AS missing_value FROM product c WHERE c.tenant_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM tenant p WHERE p.tenant_id = c.tenant_id)
UNION ALL SELECT 'sales_order' AS child_table, 'tenant_id' AS child_column, CAST(c.order_id AS VARCHAR) AS row_key, CAST(c.tenant_id AS BIGINT) AS missing_value FROM sales_order c WHERE c.tenant_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM tenant p WHERE p.tenant_id = c.tenant_id)
UNION ALL SELECT 'idempotency_key' AS child_table, 'tenant_id' AS child_column, CAST(c.idempotency_key AS VARCHAR) AS row_key, CAST(c.tenant_id AS BIGINT) AS missing_value FROM idempotency_key c WHERE c.tenant_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM tenant p WHERE p.tenant_id = c.tenant_id)
UNION ALL SELECT 'outbox_event' AS child_table, 'tenant_id' AS child_column, CAST(c.event_id AS VARCHAR) AS row_key, CAST(c.tenant_id AS BIGINT) AS missing_value FROM (SELECT DISTINCT * FROM outbox_event) c WHERE c.tenant_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM tenant p WHERE p.tenant_id = c.tenant_id)
UNION ALL SELECT 'product' AS child_table, 'category_id' AS child_column, CAST(c.product_id AS VARCHAR) AS row_key, CAST(c.category_id AS BIGINT) AS missing_value FROM product c WHERE c.category_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM category p WHERE p.category_id = c.category_id)
UNION ALL SELECT 'sales_order' AS child_table, 'customer_id' AS child_column, CAST(c.order_id AS VARCHAR) AS row_key, CAST(c.customer_id AS BIGINT) AS missing_value FROM sales_order c WHERE c.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shopper p WHERE p.customer_id = c.customer_id)
UNION ALL SELECT 'order_item' AS child_table, 'order_id' AS child_column, CAST(c.order_item_id AS VARCHAR) AS row_key, CAST(c.order_id AS BIGINT) AS missing_value FROM (SELECT DISTINCT * FROM order_item) c WHERE c.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM sales_order p WHERE p.order_id = c.order_id)
UNION ALL SELECT 'payment' AS child_table, 'order_id' AS child_column, CAST(c.payment_id AS VARCHAR) AS row_key, CAST(c.order_id AS BIGINT) AS missing_value FROM (SELECT DISTINCT * FROM payment) c WHERE c.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM sales_order p WHERE p.order_id = c.order_id)
UNION ALL SELECT 'stock_movement' AS child_table, 'order_id' AS child_column, CAST(c.movement_id AS VARCHAR) AS row_key, CAST(c.order_id AS BIGINT) AS missing_value FROM (SELECT DISTINCT * FROM stock_movement) c WHERE c.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM sales_order p WHERE p.order_id = c.order_id)
UNION ALL SELECT 'order_item' AS child_table, 'product_id' AS child_column, CAST(c.order_item_id AS VARCHAR) AS row_key, CAST(c.product_id AS BIGINT) AS missing_value FROM (SELECT DISTINCT * FROM order_item) c WHERE c.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM product p WHERE p.product_id = c.product_id)
UNION ALL SELECT 'stock_movement' AS child_table, 'product_id' AS child_column, CAST(c.movement_id AS VARCHAR) AS row_key, CAST(c.product_id AS BIGINT) AS missing_value FROM (SELECT DISTINCT * FROM stock_movement) c WHERE c.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM product p WHERE p.product_id = c.product_id)
UNION ALL SELECT 'product_price_history' AS child_table, 'product_id' AS child_column, CAST(c.price_history_id AS VARCHAR) AS row_key, CAST(c.product_id AS BIGINT) AS missing_value FROM product_price_history c WHERE c.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM product p WHERE p.product_id = c.product_id)
