WITH owners AS (
    SELECT
        m.*,
        (SELECT min(clinic) FROM clinic_settings WHERE active AND list_contains(subagendas, m.subagenda))
            AS by_subagenda,
        (SELECT min(clinic) FROM clinic_settings WHERE active AND list_contains(agendas, m.agenda)) AS by_agenda
    FROM clean_mutations m
)
SELECT
    seq, appointment_id, agenda, subagenda, coalesce(by_subagenda, by_agenda) AS clinic,
    CASE WHEN by_subagenda IS NOT NULL THEN 'subagenda' WHEN by_agenda IS NOT NULL THEN 'agenda' END AS matched_on
FROM owners
