-- Orders with events whose lifecycle event count is not 1 (2 when cancelled).
WITH counted AS (
  SELECT aggregate_id,
         COUNT(DISTINCT CASE WHEN event_type IN ('OrderCreated', 'OrderCancelled') THEN event_id END) AS event_count
  FROM outbox_event WHERE aggregate_type = 'Order' GROUP BY aggregate_id
)
SELECT o.order_id, o.status, c.event_count, CASE WHEN o.status = 'CANCELLED' THEN 2 ELSE 1 END AS expected_count
FROM sales_order o JOIN counted c ON c.aggregate_id = CAST(o.order_id AS VARCHAR)
WHERE c.event_count <> CASE WHEN o.status = 'CANCELLED' THEN 2 ELSE 1 END
