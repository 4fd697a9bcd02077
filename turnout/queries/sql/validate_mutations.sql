WITH found AS (
    SELECT seq, 'repeated' AS problem FROM appointment_mutations GROUP BY seq HAVING count(*) > 1
    UNION ALL
    SELECT seq, 'two_addresses' FROM appointment_mutations GROUP BY seq HAVING count(DISTINCT nullif(postcode, '')) > 1
    UNION ALL
    SELECT seq, 'no_plan' FROM clean_mutations WHERE planned_date IS NULL OR planned_ts IS NULL
    UNION ALL
    SELECT seq, 'no_slot_ts' FROM clean_mutations WHERE slot_ts IS NULL
    UNION ALL
    SELECT seq, 'no_entry_date' FROM clean_mutations WHERE entry_date IS NULL
    UNION ALL
    SELECT seq, 'entered_late' FROM clean_mutations WHERE entry_date >= slot_date
    UNION ALL
    SELECT seq, 'unknown_outcome' FROM clean_mutations WHERE outcome <> 'J' AND outcome <> 'N'
    UNION ALL
    SELECT seq, 'unknown_postcode' FROM clean_mutations ANTI JOIN postcode_dimension USING (postcode)
    WHERE postcode IS NOT NULL
    UNION ALL
    SELECT seq, 'time_reversed' FROM clean_mutations
    QUALIFY mutation_ts < lag(mutation_ts) OVER (PARTITION BY appointment_id ORDER BY seq)
)
SELECT seq, problem, patient_id, appointment_id FROM found JOIN clean_mutations USING (seq)
