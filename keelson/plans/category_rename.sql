-- Categories with Beverages renamed to Drinks.
SELECT category_id, CASE WHEN category_name = 'Beverages' THEN 'Drinks' ELSE category_name END AS category_name,
       description, created_at
FROM categories
