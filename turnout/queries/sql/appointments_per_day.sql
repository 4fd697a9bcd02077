SELECT
    patient_id, slot_ts, slot_date, action_ts > call_ts AS is_live,
    CASE WHEN action_ts > call_ts THEN (
        SELECT count(DISTINCT o.appointment_id) FROM flagged_slots o
        WHERE o.patient_id = s.patient_id AND o.slot_date = s.slot_date AND o.action_ts > o.call_ts
    ) END AS appts_that_day
FROM flagged_slots s
