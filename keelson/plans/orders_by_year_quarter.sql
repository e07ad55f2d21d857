-- Orders with freight above 100 per year and quarter; the mean is the exact quotient rounded once to double.
WITH cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1),
g AS (
    SELECT CAST(year(order_date) AS INTEGER) AS order_year, CAST(quarter(order_date) AS INTEGER) AS order_quarter,
           COUNT(*) AS order_count, SUM(freight) AS s, COUNT(freight) AS n
    FROM cur WHERE freight > 100 GROUP BY 1, 2
)
SELECT order_year, order_quarter, order_count, CASE WHEN n > 0 THEN CAST((CASE WHEN s < 0 THEN '-' ELSE '' END) || left(repeat('0', greatest(0, 21 - length(CAST(CAST(abs(s) * 100 AS HUGEINT) * 1000000000000000000 // n AS VARCHAR)))) || CAST(CAST(abs(s) * 100 AS HUGEINT) * 1000000000000000000 // n AS VARCHAR), length(repeat('0', greatest(0, 21 - length(CAST(CAST(abs(s) * 100 AS HUGEINT) * 1000000000000000000 // n AS VARCHAR)))) || CAST(CAST(abs(s) * 100 AS HUGEINT) * 1000000000000000000 // n AS VARCHAR)) - 20) || '.' || right(repeat('0', greatest(0, 21 - length(CAST(CAST(abs(s) * 100 AS HUGEINT) * 1000000000000000000 // n AS VARCHAR)))) || CAST(CAST(abs(s) * 100 AS HUGEINT) * 1000000000000000000 // n AS VARCHAR), 20) AS DOUBLE) END AS avg_freight FROM g
