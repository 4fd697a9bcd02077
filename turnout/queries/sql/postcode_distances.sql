-- Vincenty's inverse formula as published; it holds except near the site's antipode.
WITH RECURSIVE points AS (
    SELECT
        postcode, 1 / 298.257223563 AS f, radians(lon - 4.5301190909178) AS gap,
        atan((1 - f) * tan(radians(51.955118652773))) AS u1, atan((1 - f) * tan(radians(lat))) AS u2
    FROM postcode_dimension
), search AS (
    SELECT postcode, 0 AS step, gap AS longitude, 0e0 AS arc, 0e0 AS tilt, 0e0 AS mid FROM points
    UNION ALL
    SELECT
        postcode, step + 1,
        gap + (1 - c) * f * heading * (next_arc + c * sin(next_arc)
            * (next_mid + c * cos(next_arc) * (2 * next_mid ^ 2 - 1))),
        next_arc, next_tilt, next_mid
    FROM (
        SELECT
            postcode, step, gap, f,
            sqrt((cos(u2) * sin(longitude)) ^ 2 + (cos(u1) * sin(u2) - sin(u1) * cos(u2) * cos(longitude)) ^ 2) AS sine,
            atan2(sine, sin(u1) * sin(u2) + cos(u1) * cos(u2) * cos(longitude)) AS next_arc,
            coalesce(cos(u1) * cos(u2) * sin(longitude) / nullif(sine, 0), 0) AS heading,
            1 - heading ^ 2 AS next_tilt,
            cos(next_arc) - 2 * sin(u1) * sin(u2) / next_tilt AS next_mid,
            f / 16 * next_tilt * (4 + f * (4 - 3 * next_tilt)) AS c
        FROM search JOIN points USING (postcode) WHERE step < 12
    )
), series AS (
    SELECT
        *, tilt * ((6378137 / 6356752.314245179e0) ^ 2 - 1) AS uu,
        1 + uu / 16384 * (4096 + uu * (-768 + uu * (320 - 175 * uu))) AS a,
        uu / 1024 * (256 + uu * (-128 + uu * (74 - 47 * uu))) AS b
    FROM search WHERE step = 12
)
SELECT
    postcode,
    6356752.314245179e0 * a * (arc - b * sin(arc) * (mid + b / 4 * (
        cos(arc) * (2 * mid ^ 2 - 1) - b / 6 * mid * (4 * sin(arc) ^ 2 - 3) * (4 * mid ^ 2 - 3)
    ))) AS distance_m
FROM series
