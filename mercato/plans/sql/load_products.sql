-- Kept products: valid price, stock, reorder level, category and lengths; lowest id of its SKU key.
WITH p AS (SELECT *, lower(rtrim(sku, ' ')) AS sku_key FROM product),
first_id AS (SELECT sku_key, MIN(product_id) AS first_id FROM p GROUP BY 1)
SELECT p.product_id, CAST(COALESCE(p.tenant_id, 1) AS BIGINT) AS tenant_id, p.category_id, p.sku, p.name, p.unit_price,
       p.stock_quantity, p.reorder_level
FROM p JOIN first_id f ON f.sku_key = p.sku_key
WHERE p.unit_price > 0 AND p.stock_quantity >= 0 AND p.reorder_level >= 0
  AND EXISTS (SELECT 1 FROM category c WHERE c.category_id = p.category_id)
  AND length(p.sku) <= 40 AND length(p.name) <= 160 AND p.product_id = f.first_id
