-- Arrivals over each approach fix in sequence.
WITH p AS (
    SELECT DISTINCT fltKey AS flt, src_file, line_no, TRY_CAST(trunc(TRY_CAST(recTime AS DOUBLE)) AS BIGINT) AS t, lat, lon, alt FROM track_points WHERE TRY_CAST(trunc(TRY_CAST(recTime AS DOUBLE)) AS BIGINT) IS NOT NULL
),
ends AS (
    SELECT flt, first_value(alt) OVER w AS first_alt, last_value(alt) OVER w AS last_alt FROM p
    WINDOW w AS (PARTITION BY flt ORDER BY t, src_file, line_no ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
),
arrivals AS (SELECT DISTINCT flt FROM ends WHERE last_alt = 10.06 AND first_alt IS DISTINCT FROM 10.06),
near AS (
    SELECT w.waypoint, p.*, sqrt((p.lat - w.lat) * (p.lat - w.lat) + (p.lon - w.lon) * (p.lon - w.lon)) AS dist
    FROM p JOIN arrivals USING (flt) CROSS JOIN waypoints w
),
passes AS (
    SELECT *, row_number() OVER (PARTITION BY waypoint, flt ORDER BY dist, t, src_file, line_no) AS pos FROM near WHERE dist < 0.01
)
SELECT waypoint, flt AS flt_key, row_number() OVER s AS seq, t AS t_pass, dist, lag(flt) OVER s AS prev_flt, t - lag(t) OVER s AS gap_s
FROM passes WHERE pos = 1 WINDOW s AS (PARTITION BY waypoint ORDER BY t, flt)
