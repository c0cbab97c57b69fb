-- Kept customers: name and email within length, lowest customer id of its email key.
WITH c AS (SELECT *, lower(rtrim(email, ' ')) AS email_key FROM shopper),
first_id AS (SELECT email_key, MIN(customer_id) AS first_id FROM c GROUP BY 1)
SELECT c.customer_id, CAST(COALESCE(c.tenant_id, 1) AS BIGINT) AS tenant_id, c.full_name, c.email, c.email_key, c.is_active
FROM c JOIN first_id f ON f.email_key = c.email_key
WHERE length(c.full_name) <= 150 AND length(c.email) <= 254 AND c.customer_id = f.first_id
