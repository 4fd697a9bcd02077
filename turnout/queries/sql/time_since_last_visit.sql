WITH shows AS (
    SELECT patient_id, slot_ts FROM flagged_slots WHERE moved = 0 AND coalesce(outcome, 'J') = 'J'
), absences AS (
    SELECT patient_id, max(slot_ts) AS slot_ts
    FROM flagged_slots WHERE outcome = 'N' GROUP BY patient_id, appointment_id
)
SELECT
    s.patient_id, s.slot_ts, s.call_ts, v.slot_ts AS last_show_ts, a.slot_ts AS last_absence_ts,
    (epoch(s.slot_ts) - epoch(v.slot_ts)) / 86400 AS days_since_show,
    (epoch(s.slot_ts) - epoch(a.slot_ts)) / 86400 AS days_since_absence
FROM flagged_slots s
ASOF LEFT JOIN shows v ON v.patient_id = s.patient_id AND s.call_ts >= v.slot_ts
ASOF LEFT JOIN absences a ON a.patient_id = s.patient_id AND s.call_ts >= a.slot_ts
