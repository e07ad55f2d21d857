-- Diagnosed rows with own or family history.
WITH d AS (
    SELECT l.participant_id, COALESCE(p.previous_gdm, 0) AS pg, COALESCE(p.family_history, 0) AS fh
    FROM lab_results l LEFT JOIN participants p ON l.participant_id = p.participant_id
    WHERE l.diagnosed_gdm = 1
)
SELECT COUNT(*) AS total_diagnosed,
       COUNT(*) FILTER (WHERE pg = 1 OR fh = 1) AS with_previous_history,
       CAST(ROUND(100.0 * COUNT(*) FILTER (WHERE pg = 1 OR fh = 1) / NULLIF(COUNT(*), 0), 2) AS DECIMAL(5,2)) AS percentage_with_history
FROM d
