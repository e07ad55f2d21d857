-- Employees with each covered territory and its region.
WITH et AS (SELECT employee_id, first_name, last_name, title, unnest(territory_ids) AS territory_id FROM employees)
SELECT et.employee_id, et.first_name || ' ' || et.last_name AS employee_full_name, et.title,
       t.territory_id, t.territory_description, t.region_description
FROM et JOIN territories t ON et.territory_id = t.territory_id
