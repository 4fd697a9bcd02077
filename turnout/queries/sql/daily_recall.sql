SELECT
    coalesce(CAST(slot_date AS VARCHAR), 'all') AS period, count(DISTINCT (patient_id, slot_date)) AS patient_days,
    count(*) FILTER (label = 1) AS absences, coalesce(sum(chance) FILTER (label = 1), 0) AS expected_caught,
    avg(chance) FILTER (label = 1) AS recall
FROM eligible_slots JOIN listing_chances USING (patient_id, slot_date)
WHERE ranking = 'per_day' AND share_percent = 20
GROUP BY ROLLUP (slot_date)
HAVING count(*) > 0
