SELECT patient_id, slot_ts, DATE '2022-06-15' AS run_date, appointment_id, slot_date, clinic, lead_days
FROM judged_slots
WHERE verdict = 'eligible' AND label IS NULL AND CAST(call_ts AS DATE) = DATE '2022-06-15'
