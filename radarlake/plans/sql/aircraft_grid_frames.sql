-- Dense per-minute aircraft counts on 63 x 63 open cells.
WITH p AS (
    SELECT DISTINCT src_file, line_no,
           strptime(regexp_extract(src_file, '_(\d{8})[_.]', 1), '%Y%m%d')::DATE AS date,
           acId AS ac_id,
           TRY_CAST(trunc(TRY_CAST(recTime AS DOUBLE)) AS BIGINT) AS t,
           lat, lon, alt
    FROM track_points
),
q AS (SELECT * FROM p WHERE t IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL),
days AS (SELECT DISTINCT date FROM q),
framed AS (
    SELECT q.*, f.frame FROM q JOIN range(240) f(frame)
      ON q.t BETWEEN epoch(q.date)::BIGINT + 14400 + 60 * f.frame AND epoch(q.date)::BIGINT + 14460 + 60 * f.frame
),
cells AS (
    SELECT framed.*, y.iy, x.ix FROM framed
    JOIN range(63) y(iy) ON framed.lat > 32 + y.iy * 6.0 / 63 AND framed.lat < 32 + (y.iy + 1) * 6.0 / 63
    JOIN range(63) x(ix) ON framed.lon > -88 + x.ix * 10.0 / 63 AND framed.lon < -88 + (x.ix + 1) * 10.0 / 63
),
counts AS (SELECT date, frame, iy, ix, count(ac_id) AS n FROM cells GROUP BY ALL)
SELECT d.date, CAST(f.frame AS INTEGER) AS frame, CAST(y.iy AS INTEGER) AS iy, CAST(x.ix AS INTEGER) AS ix,
       coalesce(c.n, 0) AS n
FROM days d CROSS JOIN range(240) f(frame) CROSS JOIN range(63) y(iy) CROSS JOIN range(63) x(ix)
LEFT JOIN counts c ON c.date = d.date AND c.frame = f.frame AND c.iy = y.iy AND c.ix = x.ix
