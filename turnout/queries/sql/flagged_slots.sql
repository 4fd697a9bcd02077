SELECT
    *, CAST(moved = 1 AND coalesce(reason IN ('CS00000002', 'CS00000003', 'N', 'NF', 'P', 'Q', 'Z'), false) AS INTEGER)
        AS moved_by_patient,
    CAST(moved = 0 AND coalesce(outcome = 'J', false) AS INTEGER) AS is_show,
    CAST(coalesce(outcome = 'N', false) AS INTEGER) AS is_absence
FROM (
    SELECT
        *, slot_date - [5, 5, 5, 3, 3, 3, 4][isodow(slot_date)] + TIME '17:00:00' AS call_ts,
        CAST(lead(seq) OVER (PARTITION BY appointment_id ORDER BY action_ts, slot_ts, patient_id)
            IS NOT NULL AS INTEGER) AS moved
    FROM build_slots
)
