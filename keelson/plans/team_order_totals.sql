-- Each employee with everyone who reports to them, directly or through others; UNION ends reporting loops.
WITH RECURSIVE cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1),
own AS (SELECT e.employee_id, COUNT(o.order_id) AS n, SUM(o.freight) AS freight
        FROM employees e LEFT JOIN cur o ON o.employee_id = e.employee_id GROUP BY e.employee_id),
team AS (SELECT employee_id AS lead, employee_id AS member FROM employees
         UNION SELECT t.lead, e.employee_id FROM team t JOIN employees e ON e.reports_to = t.member)
SELECT t.lead AS employee_id, any_value(l.n) AS own_orders, COUNT(*) AS team_size,
       CAST(SUM(m.n) AS BIGINT) AS team_orders, SUM(m.freight) AS team_freight
FROM team t JOIN own m ON m.employee_id = t.member JOIN own l ON l.employee_id = t.lead GROUP BY t.lead
