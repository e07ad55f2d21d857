-- Products of the category named Beverages.
SELECT product_id, product_name, unit_price FROM products
WHERE category_id = (SELECT category_id FROM categories WHERE category_name = 'Beverages')
