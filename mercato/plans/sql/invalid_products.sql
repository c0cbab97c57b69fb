-- Products with negative stock or a price that is not positive.
SELECT product_id, sku, stock_quantity, unit_price FROM product WHERE stock_quantity < 0 OR unit_price <= 0
