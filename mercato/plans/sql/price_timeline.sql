WITH version AS (
  SELECT DISTINCT product_id, price_history_id, price, valid_from, valid_to
  FROM product_price_history WHERE valid_to IS NULL OR valid_to > valid_from
), beats AS (  -- the next version of the product that begins while this one is valid and wins over it
  SELECT a.*, b.valid_from AS from_b, coalesce(b.valid_to, TIMESTAMP '9999-01-01') AS to_b
  FROM version a LEFT JOIN version b ON a.product_id = b.product_id
   AND (b.valid_from, b.price_history_id) > (a.valid_from, a.price_history_id)
   AND b.valid_from < coalesce(a.valid_to, TIMESTAMP '9999-01-01')
), hidden AS (  -- how far the versions before reach, for each winner in order
  SELECT *, max(to_b) OVER (PARTITION BY price_history_id ORDER BY from_b, to_b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
  FROM beats
), gap AS (
  SELECT product_id, price_history_id, price, coalesce(reach, valid_from) AS starts_at, coalesce(from_b, valid_to) AS ends_at FROM hidden
  UNION ALL
  SELECT product_id, price_history_id, price, max(to_b), any_value(valid_to) FROM beats WHERE from_b IS NOT NULL
  GROUP BY product_id, price_history_id, price HAVING max(to_b) < coalesce(any_value(valid_to), TIMESTAMP '9999-01-01')
)
SELECT product_id, starts_at, ends_at, price_history_id, price FROM gap WHERE ends_at IS NULL OR starts_at < ends_at
