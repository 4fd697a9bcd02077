WITH outside AS (
    SELECT appointment_id, first(reason ORDER BY recorded_ts DESC NULLS LAST, reason) AS reason
    FROM radiology_reasons WHERE reason <> '' GROUP BY appointment_id
)
SELECT
    m.seq, m.appointment_id, c.clinic, coalesce(m.reason, o.reason) AS reason,
    CASE WHEN m.reason IS NOT NULL THEN 'log' WHEN o.reason IS NOT NULL THEN 'radiology' END AS reason_source
FROM clean_mutations m
JOIN assign_clinic c USING (seq)
LEFT JOIN outside o ON o.appointment_id = CASE WHEN c.clinic = 'Radiologie' THEN m.appointment_id END
