SELECT
    c.patient_id, c.slot_ts, list_sort(list(DISTINCT c.appointment_id)) AS appointment_ids, count(*) AS candidates,
    kept.appointment_id AS kept_appointment_id, kept.outcome AS kept_outcome,
    count(DISTINCT c.outcome) > 1 AS outcomes_differ
FROM valid_candidates c JOIN build_slots kept ON kept.patient_id = c.patient_id AND kept.slot_ts = c.slot_ts
GROUP BY c.patient_id, c.slot_ts, kept.appointment_id, kept.outcome
HAVING count(DISTINCT c.appointment_id) > 1
