WITH kept AS (
    SELECT * FROM call_entries
    WHERE remark IN ('wants_move', 'wants_cancel') AND call_date IS NOT NULL AND appointment_id IS NOT NULL
    QUALIFY call_id = max(call_id) OVER (PARTITION BY call_date, appointment_id)
), owners AS (
    SELECT appointment_id, patient_id, clinic FROM slot_input QUALIFY seq = max(seq) OVER (PARTITION BY appointment_id)
)
SELECT call_date, coalesce(clinic, '(none)') AS clinic, appointment_id, patient_id, remark, note
FROM kept LEFT JOIN owners USING (appointment_id)
