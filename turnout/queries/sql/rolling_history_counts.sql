SELECT
    s.patient_id, s.slot_ts, count(h.seq) AS prior_slots, count(*) FILTER (h.is_show = 1) AS prior_shows,
    count(*) FILTER (h.is_absence = 1) AS prior_absences, count(*) FILTER (h.moved = 1) AS prior_moves,
    count(*) FILTER (h.moved_by_patient = 1) AS prior_patient_moves,
    CASE WHEN prior_slots > 0 THEN prior_absences / prior_slots ELSE 0 END AS absence_rate,
    prior_shows = 0 AS is_new_patient
FROM flagged_slots s LEFT JOIN flagged_slots h
    ON h.patient_id = s.patient_id AND h.action_ts > s.action_ts - INTERVAL 365 DAY
    AND h.action_ts <= s.action_ts - to_days([5, 5, 5, 3, 3, 3, 4][isodow(s.action_ts)])
GROUP BY s.patient_id, s.slot_ts
