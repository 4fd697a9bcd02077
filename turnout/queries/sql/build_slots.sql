SELECT * EXCLUDE (preference) FROM valid_candidates
QUALIFY row_number() OVER (
    PARTITION BY patient_id, slot_ts ORDER BY arrival_time NULLS LAST, preference, appointment_id, seq
) = 1
