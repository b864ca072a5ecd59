-- Every (waypoint, point) pair less than 2 km apart on the great circle (haversine, R = 6373 km).
WITH p AS (
    SELECT DISTINCT src_file, line_no,
           strptime(regexp_extract(src_file, '_(\d{8})[_.]', 1), '%Y%m%d')::DATE AS date,
           acId AS ac_id,
           TRY_CAST(trunc(TRY_CAST(recTime AS DOUBLE)) AS BIGINT) AS t,
           lat, lon, alt
    FROM track_points
    WHERE lat IS NOT NULL AND lon IS NOT NULL
),
pairs AS (
    SELECT w.waypoint, p.*,
           2 * 6373.0 * atan2(
               sqrt(sin(radians(p.lat - w.lat) / 2) ^ 2
                    + cos(radians(w.lat)) * cos(radians(p.lat)) * sin(radians(p.lon - w.lon) / 2) ^ 2),
               sqrt(1 - (sin(radians(p.lat - w.lat) / 2) ^ 2
                    + cos(radians(w.lat)) * cos(radians(p.lat)) * sin(radians(p.lon - w.lon) / 2) ^ 2))) AS dist_km
    FROM p CROSS JOIN waypoints w
)
SELECT waypoint, src_file, line_no, date, ac_id, t, lat, lon, alt, dist_km FROM pairs WHERE dist_km < 2.0
