SELECT patient_id, min(admitted_ts) AS admitted_since
FROM admissions
WHERE patient_id <> '' AND admitted_ts <= DATE '2022-06-15' AND coalesce(discharged_ts > DATE '2022-06-15', true)
GROUP BY patient_id
