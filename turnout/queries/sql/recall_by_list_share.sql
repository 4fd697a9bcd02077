WITH options AS (
    SELECT ranking, unnest([5, 10, 20, 35, 50]) AS share_percent
    FROM (VALUES ('per_day'), ('per_day_clinic'), ('overall')) rankings (ranking)
), listed AS (
    SELECT ranking, share_percent, sum(chance) AS patients FROM listing_chances GROUP BY ALL
), missed AS (
    SELECT ranking, share_percent, count(*) AS slots, sum(chance) AS caught
    FROM eligible_slots JOIN listing_chances USING (patient_id, slot_date) WHERE label = 1 GROUP BY ALL
)
SELECT
    ranking, share_percent, coalesce(patients, 0) AS expected_listed, coalesce(slots, 0) AS absences,
    coalesce(caught, 0) AS expected_caught, caught / slots AS recall, coalesce(caught, 0) / patients AS caught_per_call
FROM options LEFT JOIN listed USING (ranking, share_percent) LEFT JOIN missed USING (ranking, share_percent)
