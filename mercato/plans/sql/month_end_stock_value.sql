WITH months AS (
    SELECT CAST(m AS DATE) AS month_start, m + INTERVAL 1 MONTH AS month_end
    FROM generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2026-12-01', INTERVAL 1 MONTH) AS g(m)
), later AS (
    SELECT v.product_id, m.month_start, sum(CASE v.movement_type WHEN 'IN' THEN v.quantity WHEN 'OUT' THEN -v.quantity END) AS net
    FROM (SELECT DISTINCT * FROM stock_movement) v JOIN months m ON v.occurred_at >= m.month_end
    GROUP BY ALL
), prices AS (
    SELECT h.product_id, m.month_start, h.price
    FROM product_price_history h
    JOIN months m ON h.valid_from <= m.month_end AND (h.valid_to IS NULL OR m.month_end < h.valid_to)
    QUALIFY row_number() OVER (PARTITION BY h.product_id, m.month_start ORDER BY h.valid_from DESC, h.price_history_id DESC) = 1
)
SELECT p.product_id, m.month_start, CAST(p.stock_quantity - coalesce(l.net, 0) AS BIGINT) AS closing_stock,
       CAST(h.price AS DECIMAL(19, 4)) AS list_price,
       CAST(CAST(p.stock_quantity - coalesce(l.net, 0) AS BIGINT) * h.price AS DECIMAL(19, 4)) AS stock_value
FROM product p CROSS JOIN months m
LEFT JOIN later l ON l.product_id = p.product_id AND l.month_start = m.month_start
LEFT JOIN prices h ON h.product_id = p.product_id AND h.month_start = m.month_start
