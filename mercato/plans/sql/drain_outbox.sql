WITH events AS (
    SELECT DISTINCT ON (event_id) *, processed_at IS NULL AND retry_count < 10 AS pending,
           json_valid(payload) AND regexp_matches(payload, '^\s*[\[{]') AS taken
    FROM outbox_event
)
SELECT event_id, tenant_id,
       CASE WHEN pending AND taken THEN retry_count + 1 WHEN pending THEN 10 ELSE retry_count END AS retry_count,
       CASE WHEN pending AND taken THEN TIMESTAMP '2027-01-01' ELSE processed_at END AS processed_at,
       CASE WHEN pending AND NOT taken THEN 'INVALID_PAYLOAD' ELSE last_error END AS last_error
FROM events
