-- NULL in a required column or text longer than its declared length, per distinct row.
SELECT 'tenant' AS table_name, CAST(tenant_id AS VARCHAR) AS row_key, 'tenant_id' AS column_name, 'NOT_NULL' AS rule FROM tenant WHERE tenant_id IS NULL
UNION ALL SELECT 'tenant' AS table_name, CAST(tenant_id AS VARCHAR) AS row_key, 'tenant_key' AS column_name, 'NOT_NULL' AS rule FROM tenant WHERE tenant_key IS NULL
UNION ALL SELECT 'tenant' AS table_name, CAST(tenant_id AS VARCHAR) AS row_key, 'legal_name' AS column_name, 'NOT_NULL' AS rule FROM tenant WHERE legal_name IS NULL
UNION ALL SELECT 'tenant' AS table_name, CAST(tenant_id AS VARCHAR) AS row_key, 'plan_code' AS column_name, 'NOT_NULL' AS rule FROM tenant WHERE plan_code IS NULL
UNION ALL SELECT 'tenant' AS table_name, CAST(tenant_id AS VARCHAR) AS row_key, 'created_at' AS column_name, 'NOT_NULL' AS rule FROM tenant WHERE created_at IS NULL
UNION ALL SELECT 'tenant' AS table_name, CAST(tenant_id AS VARCHAR) AS row_key, 'is_active' AS column_name, 'NOT_NULL' AS rule FROM tenant WHERE is_active IS NULL
UNION ALL SELECT 'tenant', CAST(tenant_id AS VARCHAR), 'legal_name', 'MAX_LENGTH' FROM tenant WHERE length(legal_name) > 160
UNION ALL SELECT 'tenant', CAST(tenant_id AS VARCHAR), 'plan_code', 'MAX_LENGTH' FROM tenant WHERE length(plan_code) > 20
UNION ALL SELECT 'category' AS table_name, CAST(category_id AS VARCHAR) AS row_key, 'category_id' AS column_name, 'NOT_NULL' AS rule FROM category WHERE category_id IS NULL
UNION ALL SELECT 'category' AS table_name, CAST(category_id AS VARCHAR) AS row_key, 'name' AS column_name, 'NOT_NULL' AS rule FROM category WHERE name IS NULL
UNION ALL SELECT 'category', CAST(category_id AS VARCHAR), 'name', 'MAX_LENGTH' FROM category WHERE length(name) > 100
UNION ALL SELECT 'shopper' AS table_name, CAST(customer_id AS VARCHAR) AS row_key, 'customer_id' AS column_name, 'NOT_NULL' AS rule FROM shopper WHERE customer_id IS NULL
UNION ALL SELECT 'shopper' AS table_name, CAST(customer_id AS VARCHAR) AS row_key, 'full_name' AS column_name, 'NOT_NULL' AS rule FROM shopper WHERE full_name IS NULL
UNION ALL SELECT 'shopper' AS table_name, CAST(customer_id AS VARCHAR) AS row_key, 'email' AS column_name, 'NOT_NULL' AS rule FROM shopper WHERE email IS NULL
UNION ALL SELECT 'shopper' AS table_name, CAST(customer_id AS VARCHAR) AS row_key, 'created_at' AS column_name, 'NOT_NULL' AS rule FROM shopper WHERE created_at IS NULL
UNION ALL SELECT 'shopper' AS table_name, CAST(customer_id AS VARCHAR) AS row_key, 'is_active' AS column_name, 'NOT_NULL' AS rule FROM shopper WHERE is_active IS NULL
UNION ALL SELECT 'shopper' AS table_name, CAST(customer_id AS VARCHAR) AS row_key, 'tenant_id' AS column_name, 'NOT_NULL' AS rule FROM shopper WHERE tenant_id IS NULL
UNION ALL SELECT 'shopper', CAST(customer_id AS VARCHAR), 'full_name', 'MAX_LENGTH' FROM shopper WHERE length(full_name) > 150
UNION ALL SELECT 'shopper', CAST(customer_id AS VARCHAR), 'email', 'MAX_LENGTH' FROM shopper WHERE length(email) > 254
UNION ALL SELECT 'shopper', CAST(customer_id AS VARCHAR), 'document_number', 'MAX_LENGTH' FROM shopper WHERE length(document_number) > 20
UNION ALL SELECT 'product' AS table_name, CAST(product_id AS VARCHAR) AS row_key, 'product_id' AS column_name, 'NOT_NULL' AS rule FROM product WHERE product_id IS NULL
UNION ALL SELECT 'product' AS table_name, CAST(product_id AS VARCHAR) AS row_key, 'category_id' AS column_name, 'NOT_NULL' AS rule FROM product WHERE category_id IS NULL
UNION ALL SELECT 'product' AS table_name, CAST(product_id AS VARCHAR) AS row_key, 'sku' AS column_name, 'NOT_NULL' AS rule FROM product WHERE sku IS NULL
UNION ALL SELECT 'product' AS table_name, CAST(product_id AS VARCHAR) AS row_key, 'name' AS column_name, 'NOT_NULL' AS rule FROM product WHERE name IS NULL
UNION ALL SELECT 'product' AS table_name, CAST(product_id AS VARCHAR) AS row_key, 'unit_price' AS column_name, 'NOT_NULL' AS rule FROM product WHERE unit_price IS NULL
UNION ALL SELECT 'product' AS table_name, CAST(product_id AS VARCHAR) AS row_key, 'stock_quantity' AS column_name, 'NOT_NULL' AS rule FROM product WHERE stock_quantity IS NULL
UNION ALL SELECT 'product' AS table_name, CAST(product_id AS VARCHAR) AS row_key, 'reorder_level' AS column_name, 'NOT_NULL' AS rule FROM product WHERE reorder_level IS NULL
UNION ALL SELECT 'product' AS table_name, CAST(product_id AS VARCHAR) AS row_key, 'tenant_id' AS column_name, 'NOT_NULL' AS rule FROM product WHERE tenant_id IS NULL
UNION ALL SELECT 'product', CAST(product_id AS VARCHAR), 'sku', 'MAX_LENGTH' FROM product WHERE length(sku) > 40
UNION ALL SELECT 'product', CAST(product_id AS VARCHAR), 'name', 'MAX_LENGTH' FROM product WHERE length(name) > 160
UNION ALL SELECT 'product_price_history' AS table_name, CAST(price_history_id AS VARCHAR) AS row_key, 'price_history_id' AS column_name, 'NOT_NULL' AS rule FROM product_price_history WHERE price_history_id IS NULL
UNION ALL SELECT 'product_price_history' AS table_name, CAST(price_history_id AS VARCHAR) AS row_key, 'product_id' AS column_name, 'NOT_NULL' AS rule FROM product_price_history WHERE product_id IS NULL
UNION ALL SELECT 'product_price_history' AS table_name, CAST(price_history_id AS VARCHAR) AS row_key, 'price' AS column_name, 'NOT_NULL' AS rule FROM product_price_history WHERE price IS NULL
UNION ALL SELECT 'product_price_history' AS table_name, CAST(price_history_id AS VARCHAR) AS row_key, 'valid_from' AS column_name, 'NOT_NULL' AS rule FROM product_price_history WHERE valid_from IS NULL
UNION ALL SELECT 'sales_order' AS table_name, CAST(order_id AS VARCHAR) AS row_key, 'order_id' AS column_name, 'NOT_NULL' AS rule FROM sales_order WHERE order_id IS NULL
UNION ALL SELECT 'sales_order' AS table_name, CAST(order_id AS VARCHAR) AS row_key, 'customer_id' AS column_name, 'NOT_NULL' AS rule FROM sales_order WHERE customer_id IS NULL
UNION ALL SELECT 'sales_order' AS table_name, CAST(order_id AS VARCHAR) AS row_key, 'order_date' AS column_name, 'NOT_NULL' AS rule FROM sales_order WHERE order_date IS NULL
UNION ALL SELECT 'sales_order' AS table_name, CAST(order_id AS VARCHAR) AS row_key, 'status' AS column_name, 'NOT_NULL' AS rule FROM sales_order WHERE status IS NULL
UNION ALL SELECT 'sales_order' AS table_name, CAST(order_id AS VARCHAR) AS row_key, 'discount_amount' AS column_name, 'NOT_NULL' AS rule FROM sales_order WHERE discount_amount IS NULL
UNION ALL SELECT 'sales_order' AS table_name, CAST(order_id AS VARCHAR) AS row_key, 'tenant_id' AS column_name, 'NOT_NULL' AS rule FROM sales_order WHERE tenant_id IS NULL
UNION ALL SELECT 'sales_order', CAST(order_id AS VARCHAR), 'status', 'MAX_LENGTH' FROM sales_order WHERE length(status) > 20
UNION ALL SELECT 'sales_order', CAST(order_id AS VARCHAR), 'notes', 'MAX_LENGTH' FROM sales_order WHERE length(notes) > 500
UNION ALL SELECT 'order_item' AS table_name, CAST(order_item_id AS VARCHAR) AS row_key, 'order_item_id' AS column_name, 'NOT_NULL' AS rule FROM (SELECT DISTINCT * FROM order_item) WHERE order_item_id IS NULL
UNION ALL SELECT 'order_item' AS table_name, CAST(order_item_id AS VARCHAR) AS row_key, 'order_id' AS column_name, 'NOT_NULL' AS rule FROM (SELECT DISTINCT * FROM order_item) WHERE order_id IS NULL
UNION ALL SELECT 'order_item' AS table_name, CAST(order_item_id AS VARCHAR) AS row_key, 'product_id' AS column_name, 'NOT_NULL' AS rule FROM (SELECT DISTINCT * FROM order_item) WHERE product_id IS NULL
UNION ALL SELECT 'order_item' AS table_name, CAST(order_item_id AS VARCHAR) AS row_key, 'quantity' AS column_name, 'NOT_NULL' AS rule FROM (SELECT DISTINCT * FROM order_item) WHERE quantity IS NULL
UNION ALL SELECT 'order_item' AS table_name, CAST(order_item_id AS VARCHAR) AS row_key, 'unit_price' AS column_name, 'NOT_NULL' AS rule FROM (SELECT DISTINCT * FROM order_item) WHERE unit_price IS NULL
UNION ALL SELECT 'payment' AS table_name, CAST(payment_id AS VARCHAR) AS row_key, 'payment_id' AS column_name, 'NOT_NULL' AS rule FROM (SELECT DISTINCT * FROM payment) WHERE payment_id IS NULL
UNION ALL SELECT 'payment' AS table_name, CAST(payment_id AS VARCHAR) AS row_key, 'order_id' AS column_name, 'NOT_NULL' AS rule FROM (SELECT DISTINCT * FROM payment) WHERE order_id IS NULL
UNION ALL SELECT 'payment' AS table_name, CAST(payment_id AS VARCHAR) AS row_key, 'paid_at' AS column_name, 'NOT_NULL' AS rule FROM (SELECT DISTINCT * FROM payment) WHERE paid_at IS NULL
UNION ALL SELECT 'payment' AS table_name, CAST(payment_id AS VARCHAR) AS row_key, 'amount' AS column_name, 'NOT_NULL' AS rule FROM (SELECT DISTINCT * FROM payment) WHERE amount IS NULL
UNION ALL SELECT 'payment' AS table_name, CAST(payment_id AS VARCHAR) AS row_key, 'method' AS column_name, 'NOT_NULL' AS rule FROM (SELECT DISTINCT * FROM payment) WHERE method IS NULL
UNION ALL SELECT 'payment', CAST(payment_id AS VARCHAR), 'method', 'MAX_LENGTH' FROM (SELECT DISTINCT * FROM payment) WHERE length(method) > 20
UNION ALL SELECT 'payment', CAST(payment_id AS VARCHAR), 'external_reference', 'MAX_LENGTH' FROM (SELECT DISTINCT * FROM payment) WHERE length(external_reference) > 100
UNION ALL SELECT 'stock_movement' AS table_name, CAST(movement_id AS VARCHAR) AS row_key, 'movement_id' AS column_name, 'NOT_NULL' AS rule FROM (SELECT DISTINCT * FROM stock_movement) WHERE movement_id IS NULL
UNION ALL SELECT 'stock_movement' AS table_name, CAST(movement_id AS VARCHAR) AS row_key, 'product_id' AS column_name, 'NOT_NULL' AS rule FROM (SELECT DISTINCT * FROM stock_movement) WHERE product_id IS NULL
UNION ALL SELECT 'stock_movement' AS table_name, CAST(movement_id AS VARCHAR) AS row_key, 'movement_type' AS column_name, 'NOT_NULL' AS rule FROM (SELECT DISTINCT * FROM stock_movement) WHERE movement_type IS NULL
UNION ALL SELECT 'stock_movement' AS table_name, CAST(movement_id AS VARCHAR) AS row_key, 'quantity' AS column_name, 'NOT_NULL' AS rule FROM (SELECT DISTINCT * FROM stock_movement) WHERE quantity IS NULL
UNION ALL SELECT 'stock_movement' AS table_name, CAST(movement_id AS VARCHAR) AS row_key, 'occurred_at' AS column_name, 'NOT_NULL' AS rule FROM (SELECT DISTINCT * FROM stock_movement) WHERE occurred_at IS NULL
UNION ALL SELECT 'stock_movement', CAST(movement_id AS VARCHAR), 'movement_type', 'MAX_LENGTH' FROM (SELECT DISTINCT * FROM stock_movement) WHERE length(movement_type) > 10
UNION ALL SELECT 'stock_movement', CAST(movement_id AS VARCHAR), 'reason', 'MAX_LENGTH' FROM (SELECT DISTINCT * FROM stock_movement) WHERE length(reason) > 200
UNION ALL SELECT 'idempotency_key' AS table_name, CAST(idempotency_key AS VARCHAR) AS row_key, 'idempotency_key' AS column_name, 'NOT_NULL' AS rule FROM idempotency_key WHERE idempotency_key IS NULL
UNION ALL SELECT 'idempotency_key' AS table_name, CAST(idempotency_key AS VARCHAR) AS row_key, 'tenant_id' AS column_name, 'NOT_NULL' AS rule FROM idempotency_key WHERE tenant_id IS NULL
UNION ALL SELECT 'idempotency_key' AS table_name, CAST(idempotency_key AS VARCHAR) AS row_key, 'operation' AS column_name, 'NOT_NULL' AS rule FROM idempotency_key WHERE operation IS NULL
UNION ALL SELECT 'idempotency_key' AS table_name, CAST(idempotency_key AS VARCHAR) AS row_key, 'request_hash' AS column_name, 'NOT_NULL' AS rule FROM idempotency_key WHERE request_hash IS NULL
UNION ALL SELECT 'idempotency_key' AS table_name, CAST(idempotency_key AS VARCHAR) AS row_key, 'created_at' AS column_name, 'NOT_NULL' AS rule FROM idempotency_key WHERE created_at IS NULL
UNION ALL SELECT 'idempotency_key' AS table_name, CAST(idempotency_key AS VARCHAR) AS row_key, 'expires_at' AS column_name, 'NOT_NULL' AS rule FROM idempotency_key WHERE expires_at IS NULL
UNION ALL SELECT 'idempotency_key', CAST(idempotency_key AS VARCHAR), 'operation', 'MAX_LENGTH' FROM idempotency_key WHERE length(operation) > 80
UNION ALL SELECT 'idempotency_key', CAST(idempotency_key AS VARCHAR), 'resource_id', 'MAX_LENGTH' FROM idempotency_key WHERE length(resource_id) > 100
UNION ALL SELECT 'outbox_event' AS table_name, CAST(event_id AS VARCHAR) AS row_key, 'event_id' AS column_name, 'NOT_NULL' AS rule FROM (SELECT DISTINCT * FROM outbox_event) WHERE event_id IS NULL
UNION ALL SELECT 'outbox_event' AS table_name, CAST(event_id AS VARCHAR) AS row_key, 'tenant_id' AS column_name, 'NOT_NULL' AS rule FROM (SELECT DISTINCT * FROM outbox_event) WHERE tenant_id IS NULL
UNION ALL SELECT 'outbox_event' AS table_name, CAST(event_id AS VARCHAR) AS row_key, 'aggregate_type' AS column_name, 'NOT_NULL' AS rule FROM (SELECT DISTINCT * FROM outbox_event) WHERE aggregate_type IS NULL
UNION ALL SELECT 'outbox_event' AS table_name, CAST(event_id AS VARCHAR) AS row_key, 'aggregate_id' AS column_name, 'NOT_NULL' AS rule FROM (SELECT DISTINCT * FROM outbox_event) WHERE aggregate_id IS NULL
UNION ALL SELECT 'outbox_event' AS table_name, CAST(event_id AS VARCHAR) AS row_key, 'event_type' AS column_name, 'NOT_NULL' AS rule FROM (SELECT DISTINCT * FROM outbox_event) WHERE event_type IS NULL
UNION ALL SELECT 'outbox_event' AS table_name, CAST(event_id AS VARCHAR) AS row_key, 'payload' AS column_name, 'NOT_NULL' AS rule FROM (SELECT DISTINCT * FROM outbox_event) WHERE payload IS NULL
UNION ALL SELECT 'outbox_event' AS table_name, CAST(event_id AS VARCHAR) AS row_key, 'occurred_at' AS column_name, 'NOT_NULL' AS rule FROM (SELECT DISTINCT * FROM outbox_event) WHERE occurred_at IS NULL
UNION ALL SELECT 'outbox_event' AS table_name, CAST(event_id AS VARCHAR) AS row_key, 'retry_count' AS column_name, 'NOT_NULL' AS rule FROM (SELECT DISTINCT * FROM outbox_event) WHERE retry_count IS NULL
UNION ALL SELECT 'outbox_event', CAST(event_id AS VARCHAR), 'aggregate_type', 'MAX_LENGTH' FROM (SELECT DISTINCT * FROM outbox_event) WHERE length(aggregate_type) > 60
UNION ALL SELECT 'outbox_event', CAST(event_id AS VARCHAR), 'aggregate_id', 'MAX_LENGTH' FROM (SELECT DISTINCT * FROM outbox_event) WHERE length(aggregate_id) > 100
UNION ALL SELECT 'outbox_event', CAST(event_id AS VARCHAR), 'event_type', 'MAX_LENGTH' FROM (SELECT DISTINCT * FROM outbox_event) WHERE length(event_type) > 120
UNION ALL SELECT 'outbox_event', CAST(event_id AS VARCHAR), 'last_error', 'MAX_LENGTH' FROM (SELECT DISTINCT * FROM outbox_event) WHERE length(last_error) > 1000
