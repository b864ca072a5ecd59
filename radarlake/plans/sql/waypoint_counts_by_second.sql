-- Points strictly inside the box of 0.001 degrees around each fix, per second.
SELECT w.waypoint, p.t, count(*) AS n
FROM (SELECT DISTINCT src_file, line_no, lat, lon, TRY_CAST(trunc(TRY_CAST(recTime AS DOUBLE)) AS BIGINT) AS t FROM track_points) p
JOIN waypoints w ON p.lat > w.lat - 0.001 AND p.lat < w.lat + 0.001 AND p.lon > w.lon - 0.001 AND p.lon < w.lon + 0.001
WHERE p.t IS NOT NULL GROUP BY w.waypoint, p.t
