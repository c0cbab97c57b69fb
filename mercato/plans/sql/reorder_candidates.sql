-- Products whose stock is at or below their reorder level.
SELECT product_id, sku, name, stock_quantity, reorder_level FROM product WHERE stock_quantity <= reorder_level
