SELECT
    s.*, m.clinic, CASE s.outcome WHEN 'J' THEN 0 WHEN 'N' THEN 1 END AS label,
    CASE
        WHEN m.clinic IS NULL THEN 'no_clinic'
        WHEN s.outcome NOT IN ('J', 'N') THEN 'other_outcome'
        WHEN s.lead_days IS NULL THEN 'lead_unknown'
        WHEN s.lead_days < 7 THEN 'lead_short'
        WHEN s.lead_days >= 90 THEN 'lead_long'
        WHEN c.code_rule.allow <> coalesce(list_contains(c.code_rule.codes, s.code), false) THEN 'code_rule'
        WHEN c.subagenda_rule.allow <> coalesce(list_contains(c.subagenda_rule.codes, s.subagenda), false)
            THEN 'subagenda_rule'
        ELSE 'eligible'
    END AS verdict
FROM flagged_slots s JOIN slot_input m ON m.seq = s.seq LEFT JOIN clinic_settings c ON c.clinic = m.clinic
