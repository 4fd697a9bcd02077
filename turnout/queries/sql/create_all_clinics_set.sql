-- with hospital_cohort as slot_input
SELECT
    patient_id, slot_ts, s.appointment_id, s.slot_date, s.clinic, agenda, label, distance_m, f.age, appts_that_day,
    median_minutes_early, s.lead_days, days_since_show, appt_patient_moves - moved_by_patient AS appt_patient_moves,
    prior_absences, prior_patient_moves, prior_shows, days_since_absence, previous_outcome, weekday, month_name,
    f.consult_type
FROM judged_slots s
JOIN (SELECT seq, agenda FROM slot_input) USING (seq)
JOIN build_features f USING (patient_id, slot_ts)
JOIN train_period ON s.slot_date BETWEEN first_day AND last_day
WHERE verdict = 'eligible'
    OR verdict = 'no_clinic' AND coalesce(s.outcome, 'J') IN ('J', 'N') AND s.lead_days BETWEEN 7 AND 89
