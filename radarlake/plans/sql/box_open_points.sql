-- Points strictly inside the box KQRA_IAF_08R +- 0.001 degree.
WITH p AS (
    SELECT DISTINCT src_file, line_no,
           strptime(regexp_extract(src_file, '_(\d{8})[_.]', 1), '%Y%m%d')::DATE AS date,
           acId AS ac_id,
           TRY_CAST(trunc(TRY_CAST(recTime AS DOUBLE)) AS BIGINT) AS t,
           lat, lon, alt
    FROM track_points
),
w AS (SELECT lat AS wlat, lon AS wlon FROM waypoints WHERE waypoint = 'KQRA_IAF_08R')
SELECT p.src_file, p.line_no, p.date, p.ac_id, p.t, p.lat, p.lon, p.alt FROM p, w
WHERE p.lat > wlat - 0.001 AND p.lat < wlat + 0.001 AND p.lon > wlon - 0.001 AND p.lon < wlon + 0.001
