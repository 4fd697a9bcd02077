SELECT
    seq, patient_id, appointment_id, slot_date, slot_ts, slot_ts AS action_ts, outcome, reason, duration, code,
    arrival_time
FROM in_person_steps
WHERE seq IN (SELECT max(seq) FROM in_person_steps GROUP BY appointment_id)
    AND slot_date BETWEEN DATE '2022-06-15' AND DATE '2022-06-15' + 30
