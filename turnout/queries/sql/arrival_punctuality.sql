WITH visits AS (
    SELECT
        patient_id, slot_date, slot_ts,
        CAST(date_diff('minute', CAST(arrival_time || ':00' AS TIME), CAST(slot_time || ':00' AS TIME)) AS DOUBLE)
            AS minutes_early
    FROM flagged_slots WHERE moved = 0
    QUALIFY row_number() OVER (PARTITION BY patient_id, slot_date ORDER BY slot_ts) = 1
)
SELECT v.*, median(h.minutes_early) AS year_median
FROM visits v JOIN visits h ON h.patient_id = v.patient_id AND h.slot_date BETWEEN v.slot_date - 364 AND v.slot_date
GROUP BY ALL
