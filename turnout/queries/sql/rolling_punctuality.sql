WITH known AS (
    SELECT patient_id, slot_ts, lag(year_median) OVER (PARTITION BY patient_id ORDER BY slot_date) AS earlier_median
    FROM arrival_punctuality
    QUALIFY earlier_median IS NOT NULL
)
SELECT s.patient_id, s.slot_ts, k.earlier_median AS median_minutes_early
FROM build_slots s ASOF LEFT JOIN known k ON k.patient_id = s.patient_id AND s.slot_ts >= k.slot_ts
