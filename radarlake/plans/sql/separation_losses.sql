-- Pairs of flights under 9.26 km and 1000 feet apart at a multiple of 10 seconds, states linear between reports.
WITH numbered AS (
    SELECT fltKey AS flt, TRY_CAST(trunc(TRY_CAST(recTime AS DOUBLE)) AS BIGINT) AS t, lat, lon, alt,
           row_number() OVER (PARTITION BY fltKey, TRY_CAST(trunc(TRY_CAST(recTime AS DOUBLE)) AS BIGINT) ORDER BY src_file, line_no) AS pos
    FROM track_points
    WHERE lat IS NOT NULL AND lon IS NOT NULL AND alt <> 10.06 AND TRY_CAST(trunc(TRY_CAST(recTime AS DOUBLE)) AS BIGINT) IS NOT NULL
),
p AS (SELECT flt, t, lat, lon, alt FROM numbered WHERE pos = 1),
instants AS (SELECT DISTINCT unnest(generate_series(t - 70 - t % 10, t + 70, 10)) AS tick, flt FROM p),
around AS (
    SELECT i.flt, i.tick, max(p.t) FILTER (p.t <= i.tick) AS t0, min(p.t) FILTER (p.t >= i.tick) AS t1
    FROM instants i JOIN p ON p.flt = i.flt AND p.t BETWEEN i.tick - 60 AND i.tick + 60 GROUP BY ALL
),
state AS (
    SELECT a.flt, a.tick,
           CASE WHEN t0 = t1 THEN x.lat ELSE x.lat + (y.lat - x.lat) * ((tick - t0) / (t1 - t0)) END AS lat,
           CASE WHEN t0 = t1 THEN x.lon ELSE x.lon + (y.lon - x.lon) * ((tick - t0) / (t1 - t0)) END AS lon,
           CASE WHEN t0 = t1 THEN x.alt ELSE x.alt + (y.alt - x.alt) * ((tick - t0) / (t1 - t0)) END AS alt
    FROM around a JOIN p x ON x.flt = a.flt AND x.t = a.t0 JOIN p y ON y.flt = a.flt AND y.t = a.t1
    WHERE t1 - t0 <= 60
),
pairs AS (
    SELECT a.flt AS flt_a, b.flt AS flt_b, a.tick,
           2 * 6373.0 * atan2(
               sqrt(sin(radians(b.lat - a.lat) / 2) ^ 2 + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ^ 2),
               sqrt(1 - (sin(radians(b.lat - a.lat) / 2) ^ 2 + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ^ 2))) AS km
    FROM state a JOIN state b ON a.tick = b.tick AND a.flt < b.flt AND abs(a.alt - b.alt) < 10
)
SELECT flt_a, flt_b, count(*) AS n, min(tick) AS t_first, max(tick) AS t_last, min(km) AS min_km
FROM pairs WHERE km < 9.26 GROUP BY flt_a, flt_b
