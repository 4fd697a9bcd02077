WITH observed AS (
    SELECT
        unnest(['previous_outcome', 'weekday', 'month_name', 'consult_type']) AS input_name,
        unnest([previous_outcome, weekday, month_name, consult_type]) AS value
    FROM create_train_set WHERE label IS NOT NULL
), fills AS (
    SELECT input_name, value AS fill FROM observed WHERE value IS NOT NULL GROUP BY input_name, value
    QUALIFY row_number() OVER (PARTITION BY input_name ORDER BY count(*) DESC, value) = 1
), levels AS (
    SELECT
        input_name, coalesce(value, fill) AS category, count(*) AS row_count, category = min(fill) AS is_fill_value,
        count(*) * 20 < (SELECT count(label) FROM create_train_set) AS is_rare
    FROM observed JOIN fills USING (input_name)
    GROUP BY 1, 2
)
SELECT
    *, CAST((
        SELECT count(*) FROM levels o
        WHERE o.input_name = l.input_name AND NOT o.is_rare AND (l.is_rare OR o.category < l.category)
    ) AS INTEGER) AS column_no
FROM levels l
