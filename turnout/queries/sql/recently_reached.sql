SELECT patient_id, max(call_date) AS last_reached_date
FROM call_entries JOIN call_patients USING (call_patient_id)
WHERE reached_status = 1 AND call_date >= DATE '2022-06-15' - 7 AND patient_id <> ''
GROUP BY patient_id
