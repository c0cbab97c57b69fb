-- Customer rows the session tenant 3 may write; a NULL tenant is blocked.
SELECT customer_id, COALESCE(tenant_id = 3, FALSE) AS allowed FROM shopper
