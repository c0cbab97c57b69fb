-- Final outcome per unprocessed event: DELIVERED under 10 tries, otherwise EXHAUSTED.
SELECT event_id, CAST(tenant_id AS BIGINT) AS tenant_id, event_type, aggregate_id, payload,
       CASE WHEN retry_count < 10 THEN 'DELIVERED' ELSE 'EXHAUSTED' END AS outcome
FROM (SELECT DISTINCT * FROM outbox_event) WHERE processed_at IS NULL
