-- with completed_mutations as slot_input
SELECT
    coalesce(clinic, '(all)') AS clinic, coalesce(slot_month, '(all)') AS slot_month, count(*) AS slots,
    count(*) FILTER (outcome IN ('J', 'N')) AS labelled, count(*) FILTER (outcome = 'N') AS absences,
    count(*) FILTER (outcome = 'N' AND kind IN ('rescheduled', 'cancelled')) AS late_changes,
    count(*) FILTER (outcome = 'Door Arts') AS provider_caused,
    CAST(coalesce(sum(duration) FILTER (outcome = 'N'), 0) AS BIGINT) AS lost_minutes,
    count(DISTINCT patient_id) FILTER (outcome = 'N') AS absence_patients,
    absences / nullif(labelled, 0) AS absence_share
FROM (
    SELECT s.*, coalesce(m.clinic, '(none)') AS clinic, strftime(s.slot_date, '%Y-%m') AS slot_month
    FROM build_slots s JOIN slot_input m ON m.seq = s.seq
) dated
GROUP BY ROLLUP (dated.clinic, dated.slot_month)
HAVING count(*) > 0
