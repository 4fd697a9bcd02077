SELECT
    call_date, count(*) AS entries, count(*) - count(patient) AS unlinked_entries, count(DISTINCT patient) AS patients,
    count(DISTINCT patient) FILTER (reached_status = 1) AS reached_patients,
    count(DISTINCT patient) FILTER (remark = 'forgot') AS forgot_patients,
    count(DISTINCT patient) FILTER (remark = 'wrong_contact') AS wrong_contact_patients,
    patients - count(DISTINCT patient) FILTER (reached_status IS NOT NULL) AS untried_patients,
    reached_patients / nullif(patients, 0) AS reach_share
FROM (SELECT *, nullif(patient_id, '') AS patient FROM call_entries LEFT JOIN call_patients USING (call_patient_id))
WHERE call_date IS NOT NULL
GROUP BY call_date
