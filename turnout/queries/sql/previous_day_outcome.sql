SELECT s.patient_id, s.slot_ts, s.call_ts, p.slot_ts AS previous_slot_ts, p.outcome AS previous_outcome
FROM flagged_slots s
ASOF LEFT JOIN flagged_slots p ON p.patient_id = s.patient_id AND s.call_ts + INTERVAL 7 HOUR > p.slot_ts
