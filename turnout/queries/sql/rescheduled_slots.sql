SELECT
    seq, patient_id, appointment_id, prev_planned_date AS slot_date,
    prev_planned_date + CAST(slot_time || ':00' AS TIME) AS slot_ts, mutation_ts AS action_ts,
    change_outcome AS outcome, reason, prev_duration AS duration, prev_code AS code,
    CAST(NULL AS VARCHAR) AS arrival_time, notice_hours
FROM in_person_steps s
WHERE mutation_type = 'Verplaatst' AND NOT same_day AND s.slot_date <= DATE '2022-06-15'
