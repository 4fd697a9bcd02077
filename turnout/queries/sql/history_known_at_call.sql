SELECT
    s.patient_id, s.slot_ts, s.call_ts, count(h.seq) AS known_slots,
    count(*) FILTER (h.kind = 'attended') AS known_shows,
    count(*) FILTER (h.outcome = 'N') AS known_absences, count(*) FILTER (h.kind = 'rescheduled') AS known_moves,
    count(*) FILTER (h.kind = 'rescheduled' AND h.appointment_id = s.appointment_id) AS known_appt_moves
FROM flagged_slots s LEFT JOIN (SELECT * FROM build_slots WHERE kind <> 'planned') h
    ON h.patient_id = s.patient_id AND h.slot_ts <> s.slot_ts
    AND h.action_ts > s.call_ts - INTERVAL 365 DAY AND h.action_ts <= s.call_ts
GROUP BY ALL
