WITH movement AS (
  SELECT DISTINCT movement_id, product_id, movement_type, quantity, CAST(occurred_at AS DATE) AS day
  FROM stock_movement WHERE movement_type IN ('IN', 'OUT')
), daily AS (
  SELECT product_id, day, sum(CASE movement_type WHEN 'IN' THEN quantity ELSE -quantity END) AS net,
         sum(quantity) FILTER (movement_type = 'OUT') AS sold
  FROM movement GROUP BY product_id, day
), calendar AS (
  SELECT p.product_id, p.stock_quantity, CAST(d.day AS DATE) AS day
  FROM product p, range(TIMESTAMP '2022-12-31', TIMESTAMP '2027-01-01', INTERVAL 1 DAY) AS d(day)
), state AS (
  SELECT c.product_id, c.day,
         c.stock_quantity + coalesce(sum(m.net) OVER (PARTITION BY c.product_id ORDER BY c.day), 0)
         + coalesce((SELECT sum(b.net) FROM daily b WHERE b.product_id = c.product_id AND b.day < DATE '2022-12-31'), 0) AS closing_stock,
         coalesce(sum(m.sold) OVER (PARTITION BY c.product_id ORDER BY c.day RANGE BETWEEN INTERVAL 29 DAY PRECEDING AND CURRENT ROW), 0) AS demand
  FROM calendar c LEFT JOIN daily m USING (product_id, day)
), labelled AS (
  SELECT *, CASE WHEN demand = 0 THEN 'NO_DEMAND' WHEN 30 * closing_stock < 7 * demand THEN 'CRITICAL'
                 WHEN 30 * closing_stock < 21 * demand THEN 'REORDER' ELSE 'HEALTHY' END AS inventory_health
  FROM state
), compared AS (
  SELECT *, lag(inventory_health) OVER (PARTITION BY product_id ORDER BY day) AS previous_health FROM labelled
)
SELECT product_id, day, previous_health, inventory_health, CAST(closing_stock AS BIGINT) AS closing_stock, CAST(demand AS BIGINT) AS demand
FROM compared WHERE inventory_health <> previous_health
