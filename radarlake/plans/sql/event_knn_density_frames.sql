-- Per-minute kNN (k=16) density of all events on 64 x 64 nodes.
WITH ev AS (
    SELECT DISTINCT src_file, line_no,
           strptime(regexp_extract(src_file, '_(\d{8})[_.]', 1), '%Y%m%d')::DATE AS date,
           AcId AS ac_id, EvType AS ev_type, tEv AS t_ev,
           TRY_CAST(trunc(tMidnightSecs + tEv) AS BIGINT) AS te,
           Lat AS lat, Lon AS lon
    FROM flight_events
),
p AS (SELECT src_file, line_no, date, te AS t, lat, lon, ev_type FROM ev),
q AS (SELECT * FROM p WHERE t IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL),
days AS (SELECT DISTINCT date FROM ev),
framed AS (
    SELECT q.*, f.frame FROM q JOIN range(240) f(frame)
      ON q.t BETWEEN epoch(q.date)::BIGINT + 14400 + 60 * f.frame AND epoch(q.date)::BIGINT + 14460 + 60 * f.frame
),
view AS (SELECT date, frame, (lon + 88) / 10 * 64 AS x, (lat - 32) / 6 * 64 AS y FROM framed),
frames AS (SELECT d.date, f.frame FROM days d CROSS JOIN range(240) f(frame)),
full_frames AS (SELECT date, frame FROM view GROUP BY ALL HAVING count(*) >= 16),
nodes AS (SELECT y.iy, x.ix FROM range(64) y(iy) CROSS JOIN range(64) x(ix)),
dist AS (
    SELECT v.date, v.frame, n.iy, n.ix, sqrt((n.ix - v.x) ^ 2 + (n.iy - v.y) ^ 2) AS d
    FROM view v JOIN full_frames USING (date, frame) CROSS JOIN nodes n
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY date, frame, iy, ix ORDER BY d) AS pos FROM dist),
vals AS (
    SELECT date, frame, iy, ix, CASE WHEN sum(d) = 0 THEN 'Infinity'::DOUBLE ELSE 1.0 / sum(d) END AS value
    FROM ranked WHERE pos <= 16 GROUP BY ALL
)
SELECT date, CAST(frame AS INTEGER) AS frame, CAST(iy AS INTEGER) AS iy, CAST(ix AS INTEGER) AS ix, value FROM vals
UNION ALL
SELECT fr.date, CAST(fr.frame AS INTEGER), CAST(n.iy AS INTEGER), CAST(n.ix AS INTEGER), 0.0
FROM frames fr ANTI JOIN full_frames ff ON ff.date = fr.date AND ff.frame = fr.frame CROSS JOIN nodes n
