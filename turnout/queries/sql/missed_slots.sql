SELECT
    seq, patient_id, appointment_id, slot_date, slot_ts, slot_ts AS action_ts,
    CASE WHEN reason = 'P' THEN 'J' WHEN by_patient THEN 'N' ELSE 'Door Arts' END AS outcome,
    reason, duration, code, arrival_time
FROM in_person_steps s
WHERE s.outcome = 'N' AND slot_date <= DATE '2022-06-15'
QUALIFY row_number() OVER (PARTITION BY appointment_id ORDER BY seq DESC) = 1
