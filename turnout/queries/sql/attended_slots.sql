SELECT
    seq, patient_id, appointment_id, slot_date, slot_ts, slot_ts AS action_ts, outcome, reason, duration, code,
    arrival_time
FROM in_person_steps
WHERE outcome = 'J' AND slot_date <= DATE '2022-06-15'
QUALIFY row_number() OVER (PARTITION BY appointment_id ORDER BY seq DESC) = 1
