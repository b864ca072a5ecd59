-- Five points nearest to KQRA_FAF_08R.
WITH p AS (
    SELECT DISTINCT src_file, line_no,
           strptime(regexp_extract(src_file, '_(\d{8})[_.]', 1), '%Y%m%d')::DATE AS date,
           acId AS ac_id,
           TRY_CAST(trunc(TRY_CAST(recTime AS DOUBLE)) AS BIGINT) AS t,
           lat, lon, alt
    FROM track_points
),
w AS (SELECT lat AS wlat, lon AS wlon FROM waypoints WHERE waypoint = 'KQRA_FAF_08R'),
d AS (SELECT p.*, sqrt((lat - wlat) ^ 2 + (lon - wlon) ^ 2) AS dist FROM p, w WHERE lat IS NOT NULL AND lon IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY dist, src_file, line_no) AS INTEGER) AS rank, src_file, line_no, ac_id, t, alt, dist
FROM d ORDER BY dist, src_file, line_no LIMIT 5
