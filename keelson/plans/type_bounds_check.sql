-- Text longer than its declared limit.
SELECT 'shop_customers' AS table_name, 'company_name' AS column_name, CAST(customer_id AS VARCHAR) AS row_key, CAST(length(company_name) AS INTEGER) AS char_length FROM shop_customers WHERE length(company_name) > 50
UNION ALL
SELECT 'shop_customers' AS table_name, 'contact_name' AS column_name, CAST(customer_id AS VARCHAR) AS row_key, CAST(length(contact_name) AS INTEGER) AS char_length FROM shop_customers WHERE length(contact_name) > 50
UNION ALL
SELECT 'shop_customers' AS table_name, 'city' AS column_name, CAST(customer_id AS VARCHAR) AS row_key, CAST(length(city) AS INTEGER) AS char_length FROM shop_customers WHERE length(city) > 50
UNION ALL
SELECT 'shop_customers' AS table_name, 'country' AS column_name, CAST(customer_id AS VARCHAR) AS row_key, CAST(length(country) AS INTEGER) AS char_length FROM shop_customers WHERE length(country) > 50
UNION ALL
SELECT 'employees' AS table_name, 'first_name' AS column_name, CAST(employee_id AS VARCHAR) AS row_key, CAST(length(first_name) AS INTEGER) AS char_length FROM employees WHERE length(first_name) > 50
UNION ALL
SELECT 'employees' AS table_name, 'last_name' AS column_name, CAST(employee_id AS VARCHAR) AS row_key, CAST(length(last_name) AS INTEGER) AS char_length FROM employees WHERE length(last_name) > 50
UNION ALL
SELECT 'employees' AS table_name, 'title' AS column_name, CAST(employee_id AS VARCHAR) AS row_key, CAST(length(title) AS INTEGER) AS char_length FROM employees WHERE length(title) > 50
UNION ALL
SELECT 'employees' AS table_name, 'city' AS column_name, CAST(employee_id AS VARCHAR) AS row_key, CAST(length(city) AS INTEGER) AS char_length FROM employees WHERE length(city) > 30
UNION ALL
SELECT 'employees' AS table_name, 'country' AS column_name, CAST(employee_id AS VARCHAR) AS row_key, CAST(length(country) AS INTEGER) AS char_length FROM employees WHERE length(country) > 20
UNION ALL
SELECT 'categories' AS table_name, 'category_name' AS column_name, CAST(category_id AS VARCHAR) AS row_key, CAST(length(category_name) AS INTEGER) AS char_length FROM categories WHERE length(category_name) > 50
