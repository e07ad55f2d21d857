-- Haemoglobin change beside the ethnicity mean, over joined rows; the mean is the exact quotient rounded once.
WITH j AS (
    SELECT p.participant_id, p.ethnicity, l.hb_change_percent
    FROM participants p JOIN lab_results l ON p.participant_id = l.participant_id
), m AS (
    SELECT ethnicity, SUM(hb_change_percent) AS s, COUNT(hb_change_percent) AS n FROM j GROUP BY ethnicity
)
SELECT j.participant_id, j.ethnicity, j.hb_change_percent, CASE WHEN m.n > 0 THEN CAST((CASE WHEN m.s < 0 THEN '-' ELSE '' END) || left(repeat('0', greatest(0, 21 - length(CAST(CAST(abs(m.s) * 100 AS HUGEINT) * 1000000000000000000 // m.n AS VARCHAR)))) || CAST(CAST(abs(m.s) * 100 AS HUGEINT) * 1000000000000000000 // m.n AS VARCHAR), length(repeat('0', greatest(0, 21 - length(CAST(CAST(abs(m.s) * 100 AS HUGEINT) * 1000000000000000000 // m.n AS VARCHAR)))) || CAST(CAST(abs(m.s) * 100 AS HUGEINT) * 1000000000000000000 // m.n AS VARCHAR)) - 20) || '.' || right(repeat('0', greatest(0, 21 - length(CAST(CAST(abs(m.s) * 100 AS HUGEINT) * 1000000000000000000 // m.n AS VARCHAR)))) || CAST(CAST(abs(m.s) * 100 AS HUGEINT) * 1000000000000000000 // m.n AS VARCHAR), 20) AS DOUBLE) END AS avg_hb_change_by_ethnicity
FROM j JOIN m ON j.ethnicity IS NOT DISTINCT FROM m.ethnicity
