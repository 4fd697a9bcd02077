-- with extract_cohort as slot_input
SELECT
    patient_id, slot_ts, e.appointment_id, e.slot_date, clinic, label, distance_m, age, appts_that_day,
    median_minutes_early, e.lead_days, days_since_show, appt_patient_moves, prior_absences, prior_patient_moves,
    prior_shows, days_since_absence, previous_outcome, weekday, month_name, consult_type
FROM eligible_slots e
JOIN build_features USING (patient_id, slot_ts)
JOIN train_period ON e.slot_date BETWEEN first_day AND last_day
