WITH kept AS (
    SELECT
        *, epoch_us(planned_ts) - epoch_us(mutation_ts) AS ahead,
        row_number() OVER (PARTITION BY appointment_id ORDER BY seq) AS step
    FROM slot_input
    WHERE mutation_type = 'Verplaatst'
        OR seq IN (SELECT min(seq) FROM slot_input GROUP BY appointment_id)
        OR seq IN (SELECT max(seq) FROM slot_input GROUP BY appointment_id)
)
SELECT
    m.seq, m.patient_id, m.appointment_id, m.mutation_type, p.duration AS prev_duration, p.code AS prev_code,
    p.planned_date AS prev_planned_date, p.planned_ts AS prev_planned_ts,
    (epoch_us(p.planned_ts) - epoch_us(m.mutation_ts)) / 3.6e9 AS notice_hours,
    coalesce(CAST(m.planned_ts AS DATE) = CAST(p.planned_ts AS DATE), false) AS same_day,
    CAST(round_even(
        CASE WHEN m.mutation_type = 'Verplaatst' THEN m.ahead ELSE coalesce(p.ahead, m.ahead) END / 8.64e10, 0
    ) AS INTEGER) AS lead_days,
    coalesce(m.contact_type = 'F' AND m.without_patient = 0, false) AS in_person
FROM kept m LEFT JOIN kept p ON p.appointment_id = m.appointment_id AND p.step = m.step - 1
