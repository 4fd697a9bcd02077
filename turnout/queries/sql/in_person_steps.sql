SELECT
    m.*, s.prev_duration, s.prev_code, s.prev_planned_date, s.prev_planned_ts, s.notice_hours, s.same_day, s.lead_days,
    coalesce(m.reason IN ('CS00000002', 'CS00000003', 'N', 'NF', 'Q', 'Z'), true) AS by_patient,
    CASE
        WHEN m.reason = 'P' OR by_patient AND s.notice_hours >= 24 THEN 'J'
        WHEN by_patient AND s.notice_hours < 24 THEN 'N'
        ELSE 'Door Arts'
    END AS change_outcome
FROM slot_input m JOIN mutation_steps s ON s.seq = m.seq
WHERE s.in_person
