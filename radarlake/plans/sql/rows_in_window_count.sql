-- Points strictly inside a small window near an airport.
WITH p AS (
    SELECT DISTINCT src_file, line_no,
           strptime(regexp_extract(src_file, '_(\d{8})[_.]', 1), '%Y%m%d')::DATE AS date,
           acId AS ac_id,
           TRY_CAST(trunc(TRY_CAST(recTime AS DOUBLE)) AS BIGINT) AS t,
           lat, lon, alt
    FROM track_points
)
SELECT count(*) AS n FROM p WHERE lat > 34.40 AND lat < 34.43 AND lon > -84.30 AND lon < -84.28
