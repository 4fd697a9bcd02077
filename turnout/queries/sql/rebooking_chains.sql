WITH RECURSIVE links AS (
    SELECT
        patient_id, clinic, slot_ts, slot_date, outcome,
        CASE WHEN outcome = 'N' AND lead(slot_date) OVER later - slot_date <= 90 THEN lead(slot_ts) OVER later END
            AS next_ts
    FROM judged_slots WHERE moved = 0 AND clinic IS NOT NULL
    WINDOW later AS (PARTITION BY patient_id, clinic ORDER BY slot_ts)
), walk AS (
    SELECT l.*, l.slot_ts AS start_ts
    FROM links l ANTI JOIN links p ON p.patient_id = l.patient_id AND p.next_ts = l.slot_ts
    WHERE l.outcome = 'N'
    UNION ALL
    SELECT l.*, w.start_ts FROM walk w JOIN links l ON l.patient_id = w.patient_id AND l.slot_ts = w.next_ts
)
SELECT
    patient_id, start_ts AS slot_ts, clinic, count(*) FILTER (outcome = 'N') AS missed_slots,
    max(walk.slot_ts) AS end_slot_ts, max(outcome) FILTER (next_ts IS NULL) AS end_outcome,
    CAST(max(slot_date) - min(slot_date) AS INTEGER) AS delay_days
FROM walk GROUP BY patient_id, start_ts, clinic
