-- Customers with a sales representative or owner contact.
SELECT customer_id, company_name, contact_name, contact_title FROM shop_customers
WHERE contact_title IN ('Sales Representative', 'Owner')
