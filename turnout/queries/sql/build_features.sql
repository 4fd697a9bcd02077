SELECT
    patient_id, slot_ts, s.appointment_id, s.slot_date, outcome, s.call_ts, distance_m, age, appts_that_day,
    median_minutes_early, lead_days, days_since_show, appt_patient_moves, prior_absences, prior_patient_moves,
    prior_shows, days_since_absence, previous_outcome, weekday, month_name, consult_type, prior_slots, prior_moves,
    absence_rate, is_new_patient, appt_moves, appt_provider_changes, slot_hour, is_holiday
FROM flagged_slots s
JOIN rolling_history_counts USING (patient_id, slot_ts)
JOIN appointment_change_counts USING (patient_id, slot_ts)
JOIN time_since_last_visit USING (patient_id, slot_ts)
JOIN previous_day_outcome USING (patient_id, slot_ts)
JOIN rolling_punctuality USING (patient_id, slot_ts)
JOIN distance_to_site USING (patient_id, slot_ts)
JOIN appointments_per_day USING (patient_id, slot_ts)
JOIN calendar_features USING (patient_id, slot_ts)
