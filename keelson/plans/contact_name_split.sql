-- First and second word of contact names.
SELECT customer_id, split_part(contact_name, ' ', 1) AS first_name, split_part(contact_name, ' ', 2) AS last_name, contact_title
FROM shop_customers
