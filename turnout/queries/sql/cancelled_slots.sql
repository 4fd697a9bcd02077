SELECT
    seq, patient_id, appointment_id, slot_date, slot_ts, mutation_ts AS action_ts, change_outcome AS outcome, reason,
    duration, code, CAST(NULL AS VARCHAR) AS arrival_time, notice_hours
FROM in_person_steps
WHERE mutation_type = 'Geannuleerd' AND slot_date <= DATE '2022-06-15'
QUALIFY row_number() OVER (PARTITION BY appointment_id ORDER BY seq DESC) = 1
