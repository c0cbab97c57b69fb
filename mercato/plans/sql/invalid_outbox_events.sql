-- Outbox events whose payload is not one JSON object or array, or whose retry count is negative.
WITH ev AS (SELECT DISTINCT * FROM outbox_event)
SELECT event_id, 'INVALID_PAYLOAD' AS reason FROM ev WHERE NOT COALESCE((regexp_matches(regexp_replace(payload, '^\s+|\s+$', '', 'g'), '^(\{.*\}|\[.*\])$', 's') AND json_valid(regexp_replace(payload, '^\s+|\s+$', '', 'g'))), TRUE)
UNION ALL SELECT event_id, 'NEGATIVE_RETRY' FROM ev WHERE retry_count < 0
