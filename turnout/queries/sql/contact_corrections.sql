WITH linked AS (
    SELECT * FROM call_entries JOIN call_patients USING (call_patient_id) WHERE patient_id <> ''
), failed AS (
    SELECT patient_id, count(*) AS failed_calls, max(call_date) AS last_failed_date
    FROM linked WHERE reached_status = 3 OR remark = 'wrong_contact'
    GROUP BY patient_id HAVING last_failed_date IS NOT NULL
)
SELECT
    *, (SELECT max(call_date) FROM linked WHERE patient_id = f.patient_id AND reached_status = 1) AS last_reached_date,
    (
        SELECT min(p.slot_ts) FROM planned_slots p JOIN clean_mutations m ON m.seq = p.seq
        WHERE p.patient_id = f.patient_id AND p.outcome IS NULL AND m.mutation_type IS DISTINCT FROM 'Geannuleerd'
    ) AS next_slot_ts
FROM failed f
WHERE NOT EXISTS (
    SELECT 1 FROM linked WHERE patient_id = f.patient_id AND reached_status = 1 AND call_date > f.last_failed_date
)
