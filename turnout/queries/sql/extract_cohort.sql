WITH in_person AS (
    SELECT m.*, planned_date >= first_day AS in_period
    FROM completed_mutations m JOIN train_period ON planned_date BETWEEN first_day - 365 AND last_day
    WHERE contact_type = 'F' AND without_patient = 0
)
SELECT * FROM completed_mutations
WHERE appointment_id IN (
    SELECT h.appointment_id
    FROM in_person h SEMI JOIN (SELECT * FROM in_person WHERE in_period AND clinic IS NOT NULL) member
        ON member.patient_id IS NOT DISTINCT FROM h.patient_id
)
