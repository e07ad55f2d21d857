-- Share of diagnosed rows on insulin only.
SELECT CAST(ROUND(100.0 * COUNT(*) FILTER (WHERE insulin_metformnin = 'Insulin') / NULLIF(COUNT(*), 0), 2) AS DECIMAL(5,2)) AS insulin_percentage
FROM lab_results WHERE diagnosed_gdm = 1
