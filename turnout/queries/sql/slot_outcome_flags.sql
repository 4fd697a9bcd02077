SELECT patient_id, slot_ts, appointment_id, action_ts, call_ts, moved, moved_by_patient, is_show, is_absence
FROM flagged_slots
