WITH kept AS (
    SELECT * FROM appointment_mutations
    QUALIFY row_number() OVER (PARTITION BY seq ORDER BY postcode IS NULL, postcode = '', postcode) = 1
), parsed AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(planned_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND planned_date >= '0001'
            THEN try_cast(planned_date AS DATE) END AS planned_date,
        CASE WHEN regexp_full_match(planned_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3])(:[0-5][0-9]){2}')
            AND planned_ts >= '0001' THEN try_cast(planned_ts AS TIMESTAMP) END AS planned_ts,
        nullif(regexp_extract(planned_time, '^([01][0-9]|2[0-3]):[0-5][0-9]$'), '') AS planned_time,
        nullif(regexp_extract(arrival_time, '^([01][0-9]|2[0-3]):[0-5][0-9]$'), '') AS arrival_time,
        nullif(regexp_extract(coalesce(nullif(slot_time, ''), planned_time), '^([01][0-9]|2[0-3]):[0-5][0-9]$'), '')
            AS slot_time
    )
    FROM kept
)
SELECT
    seq, nullif(patient_id, '') AS patient_id, appointment_id, mutation_ts,
    nullif(mutation_type, '') AS mutation_type, planned_date, planned_time, planned_ts,
    coalesce(parsed.slot_date, planned_date) AS slot_date, slot_time,
    coalesce(parsed.slot_date, planned_date) + CAST(slot_time || ':00' AS TIME) AS slot_ts,
    entry_date, duration, nullif(code, '') AS code, nullif(contact_type, '') AS contact_type, without_patient,
    nullif(outcome, '') AS outcome, nullif(reason, '') AS reason, arrival_time, nullif(agenda, '') AS agenda,
    nullif(subagenda, '') AS subagenda, nullif(postcode, '') AS postcode,
    CASE WHEN isfinite(age) THEN age END AS age, nullif(consult_type, '') AS consult_type
FROM parsed
