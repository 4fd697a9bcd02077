UNPIVOT (
    SELECT CAST(COLUMNS([
        'distance_m', 'age', 'appts_that_day', 'median_minutes_early', 'lead_days', 'days_since_show',
        'appt_patient_moves', 'prior_absences', 'prior_patient_moves', 'prior_shows', 'days_since_absence'
    ]) AS DOUBLE)
    FROM create_train_set WHERE label IS NOT NULL
) ON COLUMNS(*) INTO NAME input_name VALUE value
