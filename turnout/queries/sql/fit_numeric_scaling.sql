WITH centres AS (
    SELECT
        input_name, count(value) AS filled_rows,
        (SELECT count(label) FROM create_train_set) - count(value) AS null_rows, median(value) AS centre
    FROM (
        SELECT unnest([
            'distance_m', 'age', 'appts_that_day', 'median_minutes_early', 'lead_days', 'days_since_show',
            'appt_patient_moves', 'prior_absences', 'prior_patient_moves', 'prior_shows', 'days_since_absence'
        ]) AS input_name
    ) LEFT JOIN numeric_training_values USING (input_name)
    GROUP BY input_name
), quartiles AS (
    SELECT input_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
    FROM (
        SELECT input_name, value FROM numeric_training_values
        UNION ALL
        SELECT input_name, centre FROM (SELECT *, unnest(range(null_rows)) FROM centres)
    )
    GROUP BY input_name
)
SELECT *, CASE WHEN q3 = q1 THEN 1 ELSE q3 - q1 END AS spread FROM centres LEFT JOIN quartiles USING (input_name)
