-- Customers whose company name begins with A.
SELECT * FROM shop_customers WHERE company_name LIKE 'A%'
