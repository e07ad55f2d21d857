-- Tasks per employee once all requests are recorded.
WITH t AS (SELECT employee_id FROM employee_tasks UNION ALL SELECT employee_id FROM task_requests)
SELECT employee_id, COUNT(*) AS task_count, (SELECT COUNT(*) FROM t) AS total_tasks FROM t GROUP BY employee_id
