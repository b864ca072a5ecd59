-- Distinct callsigns and points in a window during 04:00-08:00 UTC, per date.
WITH p AS (
    SELECT DISTINCT src_file, line_no,
           strptime(regexp_extract(src_file, '_(\d{8})[_.]', 1), '%Y%m%d')::DATE AS date,
           acId AS ac_id,
           TRY_CAST(trunc(TRY_CAST(recTime AS DOUBLE)) AS BIGINT) AS t,
           lat, lon, alt
    FROM track_points
),
c AS (
    SELECT date, count(DISTINCT ac_id) AS n_callsigns, count(*) AS n_points FROM p
    WHERE t BETWEEN epoch(date)::BIGINT + 14400 AND epoch(date)::BIGINT + 28800
      AND lat > 33 AND lat < 36 AND lon > -86 AND lon < -82
    GROUP BY date
)
SELECT d.date, coalesce(n_callsigns, 0) AS n_callsigns, coalesce(n_points, 0) AS n_points
FROM (SELECT DISTINCT date FROM p) d LEFT JOIN c USING (date)
