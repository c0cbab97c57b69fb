-- Movement totals per product over distinct movements.
SELECT product_id,
       CAST(SUM(CASE WHEN movement_type = 'IN' THEN quantity ELSE 0 END) AS BIGINT) AS in_quantity,
       CAST(SUM(CASE WHEN movement_type = 'OUT' THEN quantity ELSE 0 END) AS BIGINT) AS out_quantity,
       CAST(SUM(CASE WHEN movement_type = 'IN' THEN quantity WHEN movement_type = 'OUT' THEN -quantity ELSE 0 END) AS BIGINT) AS net_change,
       COUNT(*) AS movements, MAX(occurred_at) AS last_occurred_at
FROM (SELECT DISTINCT * FROM stock_movement) GROUP BY product_id
