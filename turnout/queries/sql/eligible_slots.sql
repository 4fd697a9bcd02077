SELECT patient_id, slot_ts, appointment_id, slot_date, clinic, code, subagenda, lead_days, label
FROM judged_slots WHERE verdict = 'eligible'
