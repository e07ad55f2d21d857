-- Days between the two due-date estimates.
SELECT participant_id, edd_v1, us_edd, edd_consistent_with_lmp,
       CAST(edd_v1 - us_edd AS INTEGER) AS date_difference
FROM participants
