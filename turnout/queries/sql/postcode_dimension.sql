SELECT left(p.postcode, 4) || ' ' || right(p.postcode, 2) AS postcode, lon, lat
FROM postcodes p
WHERE p.postcode <> '' AND isfinite(lon + lat) AND abs(lon) <= 180 AND abs(lat) <= 90
QUALIFY row_number() OVER (PARTITION BY left(p.postcode, 4) || ' ' || right(p.postcode, 2) ORDER BY lon, lat) = 1
