-- with call_period as train_period
-- with extract_cohort as slot_input
SELECT * FROM suppress_patients
