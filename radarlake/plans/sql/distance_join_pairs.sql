-- Every (waypoint, point) pair within 0.1 degree.
WITH p AS (
    SELECT DISTINCT src_file, line_no,
           strptime(regexp_extract(src_file, '_(\d{8})[_.]', 1), '%Y%m%d')::DATE AS date,
           acId AS ac_id,
           TRY_CAST(trunc(TRY_CAST(recTime AS DOUBLE)) AS BIGINT) AS t,
           lat, lon, alt
    FROM track_points
)
SELECT w.waypoint, p.src_file, p.line_no, p.ac_id, p.t, sqrt((p.lat - w.lat) ^ 2 + (p.lon - w.lon) ^ 2) AS dist
FROM p JOIN waypoints w ON sqrt((p.lat - w.lat) ^ 2 + (p.lon - w.lon) ^ 2) <= 0.1
WHERE p.lat IS NOT NULL AND p.lon IS NOT NULL
