-- Participants stored more than once per table.
SELECT 'participants' AS table_name, participant_id, COUNT(*) AS row_count FROM participants
GROUP BY participant_id HAVING COUNT(*) > 1 OR participant_id IS NULL
UNION ALL
SELECT 'lab_results', participant_id, COUNT(*) FROM lab_results
GROUP BY participant_id HAVING COUNT(*) > 1 OR participant_id IS NULL
UNION ALL
SELECT 'birth_outcomes', participant_id, COUNT(*) FROM birth_outcomes
GROUP BY participant_id HAVING COUNT(*) > 1 OR participant_id IS NULL
