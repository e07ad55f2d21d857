-- Categories with an in-stock discontinued product.
SELECT category_id FROM categories
INTERSECT
SELECT category_id FROM products WHERE units_in_stock > 0 AND discontinued = 1
