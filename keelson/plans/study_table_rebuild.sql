-- Participants with their lab and birth rows, of which repeats are copies.
SELECT p.*, l.* EXCLUDE (participant_id), b.* EXCLUDE (participant_id)
FROM participants p
LEFT JOIN (SELECT DISTINCT * FROM lab_results) l ON l.participant_id = p.participant_id
LEFT JOIN (SELECT DISTINCT * FROM birth_outcomes) b ON b.participant_id = p.participant_id
