SELECT
    s.clinic,
    CASE WHEN w.patient_id IS NULL THEN 'not_called' WHEN w.reached THEN 'reached' ELSE 'not_reached' END AS contact,
    count(*) AS slots, count(*) FILTER (label = 1) AS absences,
    count(*) FILTER (label = 0 AND kind IN ('rescheduled', 'cancelled')) AS timely_changes,
    absences / slots AS absence_share, avg(h.absence_rate) AS mean_prior_rate
FROM judged_slots s
JOIN rolling_history_counts h ON h.patient_id = s.patient_id AND h.slot_ts = s.slot_ts
LEFT JOIN caller_worklist w ON w.patient_id = s.patient_id AND w.call_date = CAST(s.call_ts AS DATE)
WHERE verdict = 'eligible' AND label IS NOT NULL AND action_ts > call_ts
    AND CAST(call_ts AS DATE) >= (SELECT min(call_date) FROM call_entries)
    AND CAST(call_ts AS DATE) <= (SELECT max(call_date) FROM call_entries)
GROUP BY 1, 2
