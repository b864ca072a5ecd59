-- Aircraft counts per exact second and open cell, 04:00-08:00 UTC.
WITH p AS (
    SELECT DISTINCT src_file, line_no,
           strptime(regexp_extract(src_file, '_(\d{8})[_.]', 1), '%Y%m%d')::DATE AS date,
           acId AS ac_id,
           TRY_CAST(trunc(TRY_CAST(recTime AS DOUBLE)) AS BIGINT) AS t,
           lat, lon, alt
    FROM track_points
),
q AS (SELECT * FROM p WHERE t IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
      AND t BETWEEN epoch(date)::BIGINT + 14400 AND epoch(date)::BIGINT + 28800),
cells AS (
    SELECT q.*, y.iy, x.ix FROM q
    JOIN range(63) y(iy) ON q.lat > 32 + y.iy * 6.0 / 63 AND q.lat < 32 + (y.iy + 1) * 6.0 / 63
    JOIN range(63) x(ix) ON q.lon > -88 + x.ix * 10.0 / 63 AND q.lon < -88 + (x.ix + 1) * 10.0 / 63
)
SELECT date, t, CAST(iy AS INTEGER) AS iy, CAST(ix AS INTEGER) AS ix, count(ac_id) AS n
FROM cells GROUP BY ALL HAVING count(ac_id) > 0
