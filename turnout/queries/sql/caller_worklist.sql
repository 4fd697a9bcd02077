WITH calls AS (
    SELECT call_date, patient_id, count(*) AS entries, count(*) FILTER (reached_status = 1) > 0 AS reached
    FROM call_entries JOIN call_patients USING (call_patient_id)
    WHERE call_date IS NOT NULL AND patient_id <> ''
    GROUP BY ALL
)
SELECT
    *, coalesce((
        SELECT list({slot_ts: s.slot_ts, appointment_id: s.appointment_id, clinic: s.clinic} ORDER BY s.slot_ts)
        FROM judged_slots s
        WHERE s.patient_id = c.patient_id AND CAST(s.call_ts AS DATE) = c.call_date AND s.action_ts > s.call_ts
    ), []) AS appointments
FROM calls c
