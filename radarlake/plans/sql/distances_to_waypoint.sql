-- Great-circle and planar distance of every point to KQRA_FAF_08R.
WITH p AS (
    SELECT DISTINCT src_file, line_no,
           strptime(regexp_extract(src_file, '_(\d{8})[_.]', 1), '%Y%m%d')::DATE AS date,
           acId AS ac_id,
           TRY_CAST(trunc(TRY_CAST(recTime AS DOUBLE)) AS BIGINT) AS t,
           lat, lon, alt
    FROM track_points
),
w AS (SELECT lat AS wlat, lon AS wlon FROM waypoints WHERE waypoint = 'KQRA_FAF_08R'),
d AS (
    SELECT p.*, wlat, wlon,
           sin(radians(wlat - lat) / 2) ^ 2 + cos(radians(lat)) * cos(radians(wlat)) * sin(radians(wlon - lon) / 2) ^ 2 AS a,
           sqrt((lat - wlat) ^ 2 + (lon - wlon) ^ 2) AS deg
    FROM p, w WHERE lat IS NOT NULL AND lon IS NOT NULL
)
SELECT src_file, line_no, ac_id, 2 * 6373.0 * atan2(sqrt(a), sqrt(1 - a)) AS km, deg,
       deg < 0.1 AS within_01, deg < 0.5 AS within_05
FROM d
