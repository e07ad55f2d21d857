-- Emails held by more than one customer.
SELECT email, COUNT(*) AS customer_count, list_sort(list(customer_id)) AS customer_ids
FROM shop_customers WHERE email IS NOT NULL GROUP BY email HAVING COUNT(*) >= 2
