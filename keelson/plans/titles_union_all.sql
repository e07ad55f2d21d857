-- All titles, repeats kept.
SELECT title FROM employees UNION ALL SELECT contact_title FROM shop_customers
