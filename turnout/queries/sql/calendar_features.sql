SELECT
    patient_id, slot_ts, CAST(isodow(slot_date) AS VARCHAR) AS weekday, monthname(slot_date) AS month_name,
    CAST(hour(slot_ts) AS DOUBLE) AS slot_hour,
    slot_date IN (SELECT holiday_date FROM holidays_of_all_years) AS is_holiday
FROM build_slots
