-- Child values with no parent, per declared reference.
SELECT 'order_lines.order_id' AS reference_name, CAST(c.order_id AS VARCHAR) AS child_value, COUNT(*) AS row_count FROM order_lines c WHERE c.order_id IS NOT NULL AND c.order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL) GROUP BY c.order_id
UNION ALL
SELECT 'order_lines.product_id' AS reference_name, CAST(c.product_id AS VARCHAR) AS child_value, COUNT(*) AS row_count FROM order_lines c WHERE c.product_id IS NOT NULL AND c.product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL) GROUP BY c.product_id
UNION ALL
SELECT 'shop_orders.customer_id' AS reference_name, CAST(c.customer_id AS VARCHAR) AS child_value, COUNT(*) AS row_count FROM shop_orders c WHERE c.customer_id IS NOT NULL AND c.customer_id NOT IN (SELECT customer_id FROM shop_customers WHERE customer_id IS NOT NULL) GROUP BY c.customer_id
UNION ALL
SELECT 'shop_orders.employee_id' AS reference_name, CAST(c.employee_id AS VARCHAR) AS child_value, COUNT(*) AS row_count FROM shop_orders c WHERE c.employee_id IS NOT NULL AND c.employee_id NOT IN (SELECT employee_id FROM employees WHERE employee_id IS NOT NULL) GROUP BY c.employee_id
UNION ALL
SELECT 'products.category_id' AS reference_name, CAST(c.category_id AS VARCHAR) AS child_value, COUNT(*) AS row_count FROM products c WHERE c.category_id IS NOT NULL AND c.category_id NOT IN (SELECT category_id FROM categories WHERE category_id IS NOT NULL) GROUP BY c.category_id
UNION ALL
SELECT 'employees.reports_to' AS reference_name, CAST(c.reports_to AS VARCHAR) AS child_value, COUNT(*) AS row_count FROM employees c WHERE c.reports_to IS NOT NULL AND c.reports_to NOT IN (SELECT employee_id FROM employees WHERE employee_id IS NOT NULL) GROUP BY c.reports_to
