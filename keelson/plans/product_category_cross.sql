-- Every product with every category.
SELECT p.product_id, p.product_name, c.category_id, c.category_name FROM products p CROSS JOIN categories c
