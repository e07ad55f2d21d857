-- Rows that keep to all rules, parents before the rows that refer to them.
WITH c AS (SELECT * FROM categories WHERE category_name IS NOT NULL AND length(category_name) <= 50),
p AS (SELECT * FROM products WHERE product_name IS NOT NULL AND quantity_per_unit IS NOT NULL AND unit_price IS NOT NULL
      AND (category_id IS NULL OR category_id IN (SELECT category_id FROM c))),
s AS (SELECT * FROM shop_customers WHERE company_name IS NOT NULL AND contact_name IS NOT NULL
      AND greatest(length(company_name), length(contact_name), length(coalesce(city, '')), length(coalesce(country, ''))) <= 50),
e AS (SELECT * FROM employees WHERE greatest(length(coalesce(first_name, '')), length(coalesce(last_name, '')), length(coalesce(title, ''))) <= 50
      AND length(coalesce(city, '')) <= 30 AND length(coalesce(country, '')) <= 20),
newest AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1),
o AS (SELECT * FROM newest WHERE order_date IS NOT NULL AND required_date IS NOT NULL AND shipped_date IS NOT NULL
      AND (customer_id IS NULL OR customer_id IN (SELECT customer_id FROM s))
      AND (employee_id IS NULL OR employee_id IN (SELECT employee_id FROM e))),
l AS (SELECT DISTINCT order_id, product_id FROM order_lines
      WHERE order_id IN (SELECT order_id FROM o) AND product_id IN (SELECT product_id FROM p)),
n AS (SELECT 'categories' AS table_name, (SELECT COUNT(*) FROM categories) AS rows_read, (SELECT COUNT(*) FROM c) AS rows_accepted
      UNION ALL SELECT 'products', (SELECT COUNT(*) FROM products), (SELECT COUNT(*) FROM p)
      UNION ALL SELECT 'shop_customers', (SELECT COUNT(*) FROM shop_customers), (SELECT COUNT(*) FROM s)
      UNION ALL SELECT 'employees', (SELECT COUNT(*) FROM employees), (SELECT COUNT(*) FROM e)
      UNION ALL SELECT 'shop_orders', (SELECT COUNT(*) FROM shop_orders), (SELECT COUNT(*) FROM o)
      UNION ALL SELECT 'order_lines', (SELECT COUNT(*) FROM order_lines), (SELECT COUNT(*) FROM l))
SELECT table_name, rows_read, rows_accepted, rows_read - rows_accepted AS rows_rejected FROM n
