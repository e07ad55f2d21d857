-- Products outside categories 1 to 3.
SELECT product_id, product_name, category_id FROM products WHERE category_id NOT IN (1, 2, 3)
