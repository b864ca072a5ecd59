-- Exact distinct callsigns and points per date and hour inside the study box.
WITH p AS (
    SELECT DISTINCT src_file, line_no,
           strptime(regexp_extract(src_file, '_(\d{8})[_.]', 1), '%Y%m%d')::DATE AS date,
           acId AS ac_id,
           TRY_CAST(trunc(TRY_CAST(recTime AS DOUBLE)) AS BIGINT) AS t,
           lat, lon, alt
    FROM track_points
)
SELECT date, CAST(floor((t - epoch(date)::BIGINT) / 3600) AS INTEGER) AS hour,
       count(DISTINCT ac_id) AS n_callsigns, count(*) AS n_points
FROM p WHERE lat BETWEEN 32 AND 38 AND lon BETWEEN -88 AND -78 AND t IS NOT NULL
GROUP BY ALL
