-- Distinct titles of employees and customer contacts.
SELECT title FROM employees UNION SELECT contact_title FROM shop_customers
