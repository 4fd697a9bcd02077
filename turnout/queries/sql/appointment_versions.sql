WITH states AS (
    SELECT *, coalesce(mutation_type = 'Geannuleerd', false) AS is_cancelled FROM clean_mutations
), islands AS (
    SELECT
        *, row_number() OVER (PARTITION BY appointment_id ORDER BY seq) - row_number() OVER (
            PARTITION BY appointment_id, planned_ts, duration, code, contact_type, is_cancelled ORDER BY seq
        ) AS island
    FROM states
), versions AS (
    SELECT
        appointment_id, min(seq) AS first_seq, arg_min(mutation_ts, seq) AS valid_from, planned_ts, duration, code,
        contact_type, is_cancelled, count(*) AS mutations
    FROM islands
    GROUP BY appointment_id, planned_ts, duration, code, contact_type, is_cancelled, island
)
SELECT
    appointment_id, CAST(row_number() OVER in_order AS INTEGER) AS version_no, first_seq, valid_from,
    lead(valid_from) OVER in_order AS valid_to, planned_ts, duration, code, contact_type, is_cancelled, mutations
FROM versions
WINDOW in_order AS (PARTITION BY appointment_id ORDER BY first_seq)
