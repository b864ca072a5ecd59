-- Distinct (date, callsign, time, position, altitude) tuples.
WITH p AS (
    SELECT DISTINCT src_file, line_no,
           strptime(regexp_extract(src_file, '_(\d{8})[_.]', 1), '%Y%m%d')::DATE AS date,
           acId AS ac_id,
           TRY_CAST(trunc(TRY_CAST(recTime AS DOUBLE)) AS BIGINT) AS t,
           lat, lon, alt
    FROM track_points
)
SELECT DISTINCT date, ac_id, t, lat, lon, alt FROM p
