-- Employees with the added profile column.
SELECT *, CAST(employee_id AS VARCHAR) || 'linkedin_profile' AS linkedin_profile FROM employees
