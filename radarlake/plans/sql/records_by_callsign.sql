-- Points of callsign NX4TQ with their position in time order.
WITH p AS (
    SELECT DISTINCT src_file, line_no,
           strptime(regexp_extract(src_file, '_(\d{8})[_.]', 1), '%Y%m%d')::DATE AS date,
           acId AS ac_id,
           TRY_CAST(trunc(TRY_CAST(recTime AS DOUBLE)) AS BIGINT) AS t,
           lat, lon, alt
    FROM track_points
)
SELECT row_number() OVER (ORDER BY t NULLS LAST, src_file, line_no) AS seq, p.src_file, p.line_no, p.date, p.ac_id, p.t, p.lat, p.lon, p.alt
FROM p WHERE ac_id = 'NX4TQ'
