-- Orders of the employee with most orders (ties: smallest id).
WITH cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1),
top AS (SELECT employee_id FROM cur WHERE employee_id IS NOT NULL GROUP BY employee_id ORDER BY COUNT(*) DESC, employee_id LIMIT 1)
SELECT order_id, order_date, freight, employee_id FROM cur WHERE employee_id IN (SELECT employee_id FROM top)
