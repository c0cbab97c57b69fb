-- Stock per product after subtracting OUT and adding IN movements.
WITH m AS (
  SELECT product_id,
         SUM(CASE WHEN movement_type = 'IN' THEN quantity ELSE 0 END) AS in_q,
         SUM(CASE WHEN movement_type = 'OUT' THEN quantity ELSE 0 END) AS out_q
  FROM (SELECT DISTINCT * FROM stock_movement) GROUP BY product_id
)
SELECT p.product_id, p.stock_quantity AS stock_before,
       CAST(p.stock_quantity - COALESCE(m.out_q, 0) + COALESCE(m.in_q, 0) AS BIGINT) AS stock_after
FROM product p LEFT JOIN m ON m.product_id = p.product_id
