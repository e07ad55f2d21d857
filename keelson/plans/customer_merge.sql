-- Orders of merged customers go to the oldest customer with the same email.
WITH m AS (
    SELECT customer_id, first_value(customer_id) OVER (PARTITION BY trim(lower(email)) ORDER BY created_at, customer_id) AS survivor
    FROM shop_customers WHERE contains(email, '@') AND contains(email, '.'))
SELECT o.* REPLACE (COALESCE(m.survivor, o.customer_id) AS customer_id) FROM shop_orders o LEFT JOIN m ON m.customer_id = o.customer_id
