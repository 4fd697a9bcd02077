SELECT *, slots / sum(slots) OVER (PARTITION BY clinic) AS clinic_share
FROM (
    SELECT coalesce(clinic, '(none)') AS clinic, verdict, count(*) AS slots, count(DISTINCT patient_id) AS patients
    FROM judged_slots GROUP BY 1, 2
)
