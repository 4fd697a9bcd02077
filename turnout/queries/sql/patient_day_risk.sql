SELECT
    patient_id, slot_date, clinic, absence_rate AS score, appointment_id, slot_ts,
    count(*) OVER (PARTITION BY patient_id, slot_date) AS slots
FROM eligible_slots JOIN rolling_history_counts USING (patient_id, slot_ts)
QUALIFY row_number() OVER (PARTITION BY patient_id, slot_date ORDER BY absence_rate DESC, appointment_id, slot_ts) = 1
