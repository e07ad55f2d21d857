-- Every order with customer, employee, lines and products.
WITH cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1)
SELECT o.order_id, p.product_name, c.contact_name,
       CASE WHEN e.employee_id IS NOT NULL THEN COALESCE(e.first_name, '') || ' ' || COALESCE(e.last_name, '') END AS employee_name,
       o.ship_via, l.quantity
FROM cur o LEFT JOIN shop_customers c ON o.customer_id = c.customer_id
LEFT JOIN employees e ON o.employee_id = e.employee_id
LEFT JOIN order_lines l ON o.order_id = l.order_id
LEFT JOIN products p ON l.product_id = p.product_id
