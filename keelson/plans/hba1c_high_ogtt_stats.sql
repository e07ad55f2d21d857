-- HbA1c range and mean for a high glucose test; the mean is the exact quotient rounded once to double.
WITH a AS (
    SELECT MAX(hba1c_v3) AS mx, MIN(hba1c_v3) AS mn, SUM(hba1c_v3) AS s, COUNT(hba1c_v3) AS n
    FROM lab_results WHERE ogtt_high_10 = 1 AND hba1c_v3 IS NOT NULL
)
SELECT mx AS highest_hba1c_v3, mn AS lowest_hba1c_v3,
       CASE WHEN n > 0 THEN CAST((CASE WHEN s < 0 THEN '-' ELSE '' END) || left(repeat('0', greatest(0, 21 - length(CAST(CAST(abs(s) * 100 AS HUGEINT) * 1000000000000000000 // n AS VARCHAR)))) || CAST(CAST(abs(s) * 100 AS HUGEINT) * 1000000000000000000 // n AS VARCHAR), length(repeat('0', greatest(0, 21 - length(CAST(CAST(abs(s) * 100 AS HUGEINT) * 1000000000000000000 // n AS VARCHAR)))) || CAST(CAST(abs(s) * 100 AS HUGEINT) * 1000000000000000000 // n AS VARCHAR)) - 20) || '.' || right(repeat('0', greatest(0, 21 - length(CAST(CAST(abs(s) * 100 AS HUGEINT) * 1000000000000000000 // n AS VARCHAR)))) || CAST(CAST(abs(s) * 100 AS HUGEINT) * 1000000000000000000 // n AS VARCHAR), 20) AS DOUBLE) END AS average_hba1c_v3
FROM a
