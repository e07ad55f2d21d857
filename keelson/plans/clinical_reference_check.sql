-- Lab and birth rows whose participant does not exist.
SELECT 'lab_results.participant_id' AS reference_name, participant_id, COUNT(*) AS row_count
FROM lab_results l WHERE participant_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM participants p WHERE p.participant_id = l.participant_id)
GROUP BY participant_id
UNION ALL
SELECT 'birth_outcomes.participant_id', participant_id, COUNT(*)
FROM birth_outcomes b WHERE participant_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM participants p WHERE p.participant_id = b.participant_id)
GROUP BY participant_id
