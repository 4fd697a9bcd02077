WITH ranked AS (
    SELECT
        patient_id, slot_date, clinic, score, ranking, count(*) OVER (PARTITION BY ranking, rivals) AS group_size,
        rank() OVER (PARTITION BY ranking, rivals ORDER BY score DESC) - 1 AS above,
        count(*) OVER (PARTITION BY ranking, rivals, score) AS tied
    FROM (
        SELECT
            *, unnest(['per_day', 'per_day_clinic', 'overall']) AS ranking,
            unnest([CAST(slot_date AS VARCHAR), CAST(slot_date AS VARCHAR) || clinic, '']) AS rivals
        FROM patient_day_risk
    )
)
SELECT *, least(1, greatest(0, (group_size * share_percent / 100 - above) / tied)) AS chance
FROM (SELECT *, unnest([5, 10, 20, 35, 50]) AS share_percent FROM ranked)
