WITH teams AS (
    SELECT call_date, list_sort(list(DISTINCT caller)) AS callers
    FROM call_entries WHERE caller <> '' GROUP BY call_date
)
SELECT
    call_date, patient_id, entries,
    callers[(row_number() OVER (PARTITION BY call_date ORDER BY patient_id) - 1) % len(callers) + 1] AS caller
FROM caller_worklist LEFT JOIN teams USING (call_date)
