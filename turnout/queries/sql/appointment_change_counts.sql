WITH pairs AS (
    SELECT
        s.patient_id, s.slot_ts, s.appointment_id, h.moved, h.moved_by_patient, h.outcome,
        (h.action_ts, h.slot_ts, h.patient_id) <= (s.action_ts, s.slot_ts, s.patient_id) AS settled_before,
        (h.slot_ts, h.patient_id) <= (s.slot_ts, s.patient_id) AS planned_before
    FROM flagged_slots s JOIN flagged_slots h ON h.appointment_id = s.appointment_id
)
SELECT
    patient_id, slot_ts, appointment_id, count(*) FILTER (settled_before AND moved = 1) AS appt_moves,
    count(*) FILTER (settled_before AND moved_by_patient = 1) AS appt_patient_moves,
    count(*) FILTER (planned_before AND outcome = 'Door Arts') AS appt_provider_changes
FROM pairs GROUP BY ALL
