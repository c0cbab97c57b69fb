-- Pending, exhausted and processed outbox events per tenant and event type.
SELECT CAST(tenant_id AS BIGINT) AS tenant_id, event_type,
       COUNT(*) FILTER (WHERE processed_at IS NULL AND retry_count < 10) AS pending,
       COUNT(*) FILTER (WHERE processed_at IS NULL AND retry_count >= 10) AS exhausted,
       COUNT(*) FILTER (WHERE processed_at IS NOT NULL) AS processed,
       MIN(occurred_at) FILTER (WHERE processed_at IS NULL AND retry_count < 10) AS oldest_pending_at
FROM (SELECT DISTINCT * FROM outbox_event) GROUP BY 1, 2
