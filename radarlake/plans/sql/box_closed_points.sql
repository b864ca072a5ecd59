-- Points inside or on the edge of a fixed window.
WITH p AS (
    SELECT DISTINCT src_file, line_no,
           strptime(regexp_extract(src_file, '_(\d{8})[_.]', 1), '%Y%m%d')::DATE AS date,
           acId AS ac_id,
           TRY_CAST(trunc(TRY_CAST(recTime AS DOUBLE)) AS BIGINT) AS t,
           lat, lon, alt
    FROM track_points
)
SELECT p.src_file, p.line_no, p.date, p.ac_id, p.t, p.lat, p.lon, p.alt FROM p WHERE lat BETWEEN 30.01 AND 40.01 AND lon BETWEEN -90.01 AND -80.01
