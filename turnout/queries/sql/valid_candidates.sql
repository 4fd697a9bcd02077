WITH candidates AS (
    SELECT *, 'attended' AS kind, 1 AS preference FROM attended_slots
    UNION ALL BY NAME SELECT *, 'missed' AS kind, 2 AS preference FROM missed_slots
    UNION ALL BY NAME SELECT *, 'rescheduled' AS kind, 3 AS preference FROM rescheduled_slots
    UNION ALL BY NAME SELECT *, 'cancelled' AS kind, 4 AS preference FROM cancelled_slots
    UNION ALL BY NAME SELECT *, 'planned' AS kind, 5 AS preference FROM planned_slots
)
SELECT
    c.patient_id, c.slot_ts, c.appointment_id, c.seq, c.kind, c.slot_date, m.slot_time, c.action_ts, c.outcome,
    c.reason, m.notice_hours, m.lead_days, c.duration, c.code, c.arrival_time, m.subagenda, m.postcode, m.age,
    m.consult_type, c.preference
FROM candidates c JOIN in_person_steps m ON m.seq = c.seq
WHERE c.slot_ts IS NOT NULL AND m.entry_date < c.slot_date
