-- White participants due in 2015.
SELECT participant_id, edd_v1, ethnicity FROM participants
WHERE ethnicity = 'White' AND edd_v1 BETWEEN DATE '2015-01-01' AND DATE '2015-12-31'
