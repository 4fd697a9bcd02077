WITH calls AS (
    SELECT DISTINCT
        appointment_id, planned_date,
        planned_date - [5, 5, 5, 3, 3, 3, 4][isodow(planned_date)] + TIME '17:00:00' AS call_ts
    FROM clean_mutations WHERE planned_date IS NOT NULL
), standing AS (
    SELECT c.*, max(m.seq) FILTER (m.mutation_ts <= c.call_ts) AS seq, max(m.seq) AS final_seq
    FROM calls c JOIN clean_mutations m ON m.appointment_id = c.appointment_id
    GROUP BY ALL
)
SELECT
    s.appointment_id, s.planned_date, s.call_ts, s.seq, m.patient_id, m.planned_ts,
    CASE
        WHEN f.mutation_type = 'Geannuleerd' THEN 'cancelled'
        WHEN f.planned_date = s.planned_date THEN 'kept'
        ELSE 'changed'
    END AS fate
FROM standing s JOIN clean_mutations m ON m.seq = s.seq JOIN clean_mutations f ON f.seq = s.final_seq
WHERE m.planned_date = s.planned_date AND m.contact_type = 'F' AND m.without_patient = 0
    AND coalesce(m.mutation_type, '') <> 'Geannuleerd'
