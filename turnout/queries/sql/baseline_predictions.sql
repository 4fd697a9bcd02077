SELECT run_date, patient_id, slot_ts, appointment_id, slot_date, clinic, absence_rate AS score
FROM suppress_patients JOIN rolling_history_counts USING (patient_id, slot_ts)
