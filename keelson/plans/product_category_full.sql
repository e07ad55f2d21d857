-- Products beside category names, both sides kept.
SELECT p.category_id, p.product_name, c.category_name
FROM products p FULL OUTER JOIN categories c ON p.category_id = c.category_id
