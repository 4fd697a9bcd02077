WITH both_sets AS (
    SELECT *, false AS is_later FROM {create_train_set} UNION ALL SELECT *, true FROM {create_holdout_set}
), cells AS (
    SELECT *, input_name NOT IN ('previous_outcome', 'weekday', 'month_name', 'consult_type') AS is_number
    FROM (
        SELECT
            clinic, is_later,
            COLUMNS(* EXCLUDE (patient_id, slot_ts, appointment_id, slot_date, clinic, label, is_later))::VARCHAR
        FROM both_sets
    ) UNPIVOT INCLUDE NULLS (value FOR input_name IN (COLUMNS(* EXCLUDE (clinic, is_later))))
), sorted AS (
    SELECT input_name, list_sort(list(value::DOUBLE)) AS numbers
    FROM cells WHERE is_number AND NOT is_later AND value IS NOT NULL GROUP BY ALL
), cuts AS (
    SELECT input_name, list_distinct([numbers[ceil(k * len(numbers) / 10)::INT] FOR k IN range(1, 10)]) AS edges
    FROM sorted
), bins AS (
    SELECT
        pooled AS clinic, input_name,
        CASE
            WHEN value IS NULL OR NOT is_number THEN value
            ELSE coalesce(len([edge FOR edge IN edges IF edge < try_cast(value AS DOUBLE)]), 0)::VARCHAR
        END AS bin,
        count(*) FILTER (NOT is_later) AS in_train, count(*) FILTER (is_later) AS in_later
    FROM (SELECT *, unnest([clinic, '(all)']) AS pooled FROM cells) LEFT JOIN cuts USING (input_name)
    GROUP BY ALL
), shares AS (
    SELECT
        *, greatest(in_later / sum(in_later) OVER own, 0.0001) AS p,
        greatest(in_train / sum(in_train) OVER own, 0.0001) AS q
    FROM bins WINDOW own AS (PARTITION BY clinic, input_name)
)
SELECT
    clinic, input_name, sum(in_train) AS train_rows, sum(in_later) AS holdout_rows,
    sum(IF(bin IS NULL, in_train, 0)) AS train_nulls, sum(IF(bin IS NULL, in_later, 0)) AS holdout_nulls,
    sum((p - q) * ln(p / q)) AS drift
FROM shares GROUP BY ALL HAVING train_rows > 0 AND holdout_rows > 0
