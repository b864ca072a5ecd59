-- Latest point per (date, callsign).
WITH p AS (
    SELECT DISTINCT src_file, line_no,
           strptime(regexp_extract(src_file, '_(\d{8})[_.]', 1), '%Y%m%d')::DATE AS date,
           acId AS ac_id,
           TRY_CAST(trunc(TRY_CAST(recTime AS DOUBLE)) AS BIGINT) AS t,
           lat, lon, alt
    FROM track_points
),
r AS (SELECT *, row_number() OVER (PARTITION BY date, ac_id ORDER BY t DESC, line_no DESC, src_file DESC) AS pos
      FROM p WHERE ac_id IS NOT NULL AND t IS NOT NULL)
SELECT src_file, line_no, date, ac_id, t, lat, lon, alt FROM r WHERE pos = 1
