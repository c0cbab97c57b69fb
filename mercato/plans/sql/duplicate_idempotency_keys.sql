-- Idempotency keys stored more than once within a tenant.
SELECT tenant_id, idempotency_key, COUNT(*) AS key_count
FROM idempotency_key GROUP BY tenant_id, idempotency_key HAVING COUNT(*) > 1
