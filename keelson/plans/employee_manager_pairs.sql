-- Employee and manager names.
SELECT e.employee_id, e.first_name || ' ' || e.last_name AS employee_name,
       m.employee_id AS manager_id, m.first_name || ' ' || m.last_name AS manager_name
FROM employees e JOIN employees m ON e.reports_to = m.employee_id
WHERE e.employee_id <> m.employee_id
