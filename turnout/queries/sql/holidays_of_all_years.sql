-- Easter by the anonymous Gregorian algorithm, for every year that a mutation mentions.
WITH years AS (
    SELECT year(slot_date) AS y FROM appointment_mutations UNION SELECT year(planned_date) FROM clean_mutations
), easters AS (
    SELECT
        y, y // 100 AS b,
        (19 * (y % 19) + b - b // 4 - (b - (b + 8) // 25 + 1) // 3 + 15) % 30 AS h,
        (32 + 2 * (b % 4) + 2 * (y % 100 // 4) - h - y % 4) % 7 AS l,
        make_date(y, 3, 22) + CAST(h + l - 7 * ((y % 19 + 11 * h + 22 * l) // 451) AS INTEGER) AS easter
    FROM years WHERE y IS NOT NULL
), days AS (
    SELECT easter, CAST(unnest(generate_series(make_date(y, 1, 1), make_date(y, 12, 31), INTERVAL 1 DAY)) AS DATE) AS d
    FROM easters
), marked AS (
    SELECT
        d AS holiday_date,
        strftime(d, '%m-%d') IN ('01-01', '05-05', '12-05', '12-25', '12-26')
            OR strftime(d, '%m-%d') = '04-27' AND isodow(d) <> 7 OR strftime(d, '%m-%d') = '04-26' AND isodow(d) = 6
            OR d - easter IN (-2, 0, 1, 39, 40, 49, 50) AS is_public,
        EXISTS (SELECT 1 FROM school_holidays WHERE school_region = 'middle' AND d BETWEEN start_date AND end_date)
            AS is_school
    FROM days
)
SELECT * FROM marked WHERE is_public OR is_school
