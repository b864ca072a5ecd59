-- Points of arriving flights inside the closed box around each waypoint.
WITH p AS (
    SELECT DISTINCT src_file, line_no,
           strptime(regexp_extract(src_file, '_(\d{8})[_.]', 1), '%Y%m%d')::DATE AS date,
           acId AS ac_id,
           TRY_CAST(trunc(TRY_CAST(recTime AS DOUBLE)) AS BIGINT) AS t,
           lat, lon, alt
    FROM track_points
),
ends AS (
    SELECT date, ac_id, alt,
           row_number() OVER (PARTITION BY date, ac_id ORDER BY t, line_no, src_file) AS first_pos,
           row_number() OVER (PARTITION BY date, ac_id ORDER BY t DESC, line_no DESC, src_file DESC) AS last_pos
    FROM p WHERE ac_id IS NOT NULL AND t IS NOT NULL
),
flows AS (
    SELECT date, ac_id,
           CASE WHEN max(CASE WHEN first_pos = 1 THEN alt END) = 10.06 THEN 'departure'
                WHEN max(CASE WHEN last_pos = 1 THEN alt END) = 10.06 THEN 'arrival'
                ELSE 'unknown' END AS flow
    FROM ends GROUP BY date, ac_id
)
SELECT w.waypoint, p.src_file, p.line_no, p.date, p.ac_id, p.t, p.lat, p.lon, p.alt
FROM p JOIN flows f ON f.date = p.date AND f.ac_id = p.ac_id AND f.flow = 'arrival'
JOIN waypoints w ON p.lat BETWEEN w.lat - 0.001 AND w.lat + 0.001 AND p.lon BETWEEN w.lon - 0.001 AND w.lon + 0.001
WHERE p.t IS NOT NULL
