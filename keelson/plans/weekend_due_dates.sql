-- Due dates by last period that fall on a weekend.
SELECT participant_id, edd_v1, rpad(lower(dayname(edd_v1)), 9, ' ') AS weekday
FROM participants
WHERE dayofweek(edd_v1) IN (0, 6)
