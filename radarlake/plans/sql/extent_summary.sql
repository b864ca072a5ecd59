-- Bounding box, time range and counts per date.
WITH p AS (
    SELECT DISTINCT src_file, line_no,
           strptime(regexp_extract(src_file, '_(\d{8})[_.]', 1), '%Y%m%d')::DATE AS date,
           acId AS ac_id,
           TRY_CAST(trunc(TRY_CAST(recTime AS DOUBLE)) AS BIGINT) AS t,
           lat, lon, alt
    FROM track_points
)
SELECT date, count(*) AS n, count(*) FILTER (WHERE lat IS NOT NULL AND lon IS NOT NULL) AS n_pos,
       min(lat) AS lat_min, max(lat) AS lat_max, min(lon) AS lon_min, max(lon) AS lon_max,
       min(t) AS t_min, max(t) AS t_max
FROM p GROUP BY date
