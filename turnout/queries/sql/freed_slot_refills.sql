WITH plans AS (
    SELECT
        *, planned_ts + to_minutes(duration) AS end_ts,
        lag(seq) OVER (PARTITION BY appointment_id ORDER BY seq) AS seq_before
    FROM clean_mutations
), holding AS (
    SELECT * FROM plans
    WHERE planned_ts IS NOT NULL AND subagenda IS NOT NULL AND duration > 0
        AND mutation_type IS DISTINCT FROM 'Geannuleerd'
), bookings AS (
    SELECT m.* FROM holding m ANTI JOIN holding p ON p.seq = m.seq_before AND p.planned_ts = m.planned_ts
), releases AS (
    SELECT m.seq, m.appointment_id, m.mutation_ts, p.subagenda, p.planned_ts, p.duration, p.end_ts
    FROM plans m
    JOIN holding p ON p.seq = m.seq_before
    ANTI JOIN holding own ON own.seq = m.seq AND own.planned_ts = p.planned_ts
    WHERE m.mutation_type IN ('Verplaatst', 'Geannuleerd')
), taken_seconds AS (
    SELECT
        r.seq, b.seq AS refill_seq,
        unnest(range(greatest(r.planned_ts, b.planned_ts), least(r.end_ts, b.end_ts), INTERVAL 1 SECOND)) AS taken
    FROM releases r JOIN bookings b USING (subagenda)
    WHERE b.appointment_id <> r.appointment_id AND b.planned_ts < r.end_ts AND r.planned_ts < b.end_ts
        AND r.mutation_ts < b.mutation_ts AND b.mutation_ts < b.planned_ts
)
SELECT
    seq, appointment_id, subagenda, planned_ts AS freed_ts, duration AS freed_minutes,
    (epoch_us(planned_ts) - epoch_us(mutation_ts)) / 3600e6 AS notice_hours, min(refill_seq) AS refill_seq,
    count(DISTINCT taken) / 60 AS refilled_minutes
FROM releases LEFT JOIN taken_seconds USING (seq)
GROUP BY ALL
