WITH made AS (
    SELECT call_id, patient_id, appointment_id, call_date, reached_status
    FROM call_entries JOIN call_patients USING (call_patient_id)
    WHERE call_date IS NOT NULL AND reached_status IS NOT NULL AND patient_id <> ''
)
SELECT call_id, 'opted_out' AS finding, patient_id, call_date, NULL::DATE AS evidence_date
FROM made SEMI JOIN read_opt_outs USING (patient_id)
UNION ALL
SELECT call_id, 'admitted', patient_id, call_date, min(admitted_ts)::DATE
FROM made JOIN admissions USING (patient_id)
WHERE admitted_ts <= call_date AND coalesce(discharged_ts > call_date, true)
GROUP BY ALL
UNION ALL
SELECT c.call_id, 'reached_before', patient_id, c.call_date, max(e.call_date)
FROM made c JOIN made e USING (patient_id)
WHERE e.reached_status = 1 AND c.call_date - e.call_date BETWEEN 1 AND 7
GROUP BY ALL
UNION ALL
SELECT call_id, 'not_due', c.patient_id, call_date, NULL
FROM made c ANTI JOIN agenda_at_call_moment a ON a.appointment_id = c.appointment_id AND a.call_ts::DATE = c.call_date
WHERE c.appointment_id IS NOT NULL
