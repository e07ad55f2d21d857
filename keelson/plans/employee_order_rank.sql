-- Employees ranked by orders handled, fewest first.
WITH cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1),
g AS (
    SELECT e.employee_id,
           CASE WHEN e.employee_id IS NOT NULL THEN COALESCE(e.first_name, '') || ' ' || COALESCE(e.last_name, '') END AS employee_name,
           COUNT(*) AS total_orders
    FROM cur o LEFT JOIN employees e ON o.employee_id = e.employee_id
    GROUP BY 1, 2
)
SELECT employee_id, employee_name, total_orders, CAST(rank() OVER (ORDER BY total_orders) AS INTEGER) AS order_rank FROM g
