-- Status line per diagnosed lab row of a known participant.
SELECT p.participant_id, p.still_birth, l.diagnosed_gdm, p.previous_gdm,
       'Participant: ' || CAST(p.participant_id AS VARCHAR)
       || ', Still-birth: ' || COALESCE(p.still_birth, '<NULL>')
       || ', GDM: ' || COALESCE(CAST(l.diagnosed_gdm AS VARCHAR), '<NULL>')
       || ', Previous GDM: ' || COALESCE(CAST(p.previous_gdm AS VARCHAR), '<NULL>') AS report_line
FROM participants p JOIN lab_results l ON p.participant_id = l.participant_id
WHERE l.diagnosed_gdm = 1
