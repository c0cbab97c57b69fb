WITH request AS (
  SELECT DISTINCT request_seq, tenant_id, idempotency_key, request_hash, requested_at
  FROM order_command WHERE command_type = 'CREATE' AND idempotency_key IS NOT NULL
), record AS (
  SELECT tenant_id, idempotency_key, arg_max(expires_at, created_at) AS expires_at, arg_max(request_hash, created_at) AS request_hash,
         NULL AS request_seq
  FROM idempotency_key GROUP BY tenant_id, idempotency_key
  UNION ALL
  SELECT tenant_id, idempotency_key, arg_min(requested_at, request_seq) + INTERVAL 24 HOUR, arg_min(request_hash, request_seq), min(request_seq)
  FROM request r WHERE NOT EXISTS (
    SELECT 1 FROM idempotency_key k WHERE k.tenant_id = r.tenant_id AND k.idempotency_key = r.idempotency_key)
  GROUP BY tenant_id, idempotency_key
)
SELECT r.tenant_id, r.idempotency_key,
       count(*) FILTER (k.expires_at > r.requested_at AND k.request_hash = r.request_hash) AS replays,
       count(*) FILTER (k.expires_at > r.requested_at AND k.request_hash IS DISTINCT FROM r.request_hash) AS conflicts,
       count(*) FILTER (k.expires_at <= r.requested_at) AS expired,
       max(r.requested_at) AS last_requested_at
FROM request r JOIN record k USING (tenant_id, idempotency_key)
WHERE k.request_seq IS DISTINCT FROM r.request_seq
GROUP BY r.tenant_id, r.idempotency_key
