-- Email keys (lower-cased, trailing blanks removed) held by more than one customer.
SELECT lower(rtrim(email, ' ')) AS email_key, COUNT(DISTINCT customer_id) AS customer_count
FROM shopper GROUP BY 1 HAVING COUNT(DISTINCT customer_id) > 1
