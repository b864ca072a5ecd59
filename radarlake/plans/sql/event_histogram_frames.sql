-- Dense per-minute 32 x 32 histogram of loop and go-around events.
WITH ev AS (
    SELECT DISTINCT src_file, line_no,
           strptime(regexp_extract(src_file, '_(\d{8})[_.]', 1), '%Y%m%d')::DATE AS date,
           AcId AS ac_id, EvType AS ev_type, tEv AS t_ev,
           TRY_CAST(trunc(tMidnightSecs + tEv) AS BIGINT) AS te,
           Lat AS lat, Lon AS lon
    FROM flight_events
),
p AS (SELECT src_file, line_no, date, te AS t, lat, lon, ev_type FROM ev),
q AS (SELECT * FROM p WHERE lat IS NOT NULL AND lon IS NOT NULL AND t IS NOT NULL AND ev_type IN ('EV_LOOP', 'EV_GOA')),
days AS (SELECT DISTINCT date FROM ev WHERE ev_type IN ('EV_LOOP', 'EV_GOA')),
framed AS (
    SELECT q.*, f.frame FROM q JOIN range(240) f(frame)
      ON q.t BETWEEN epoch(q.date)::BIGINT + 14400 + 60 * f.frame AND epoch(q.date)::BIGINT + 14460 + 60 * f.frame
),
binned AS (
    SELECT date, frame,
           CASE WHEN lat = 38 THEN 31 ELSE CAST(floor((lat - 32) / (6.0 / 32)) AS INTEGER) END AS iy,
           CASE WHEN lon = -78 THEN 31 ELSE CAST(floor((lon + 88) / (10.0 / 32)) AS INTEGER) END AS ix
    FROM framed WHERE lat BETWEEN 32 AND 38 AND lon BETWEEN -88 AND -78
),
counts AS (SELECT date, frame, iy, ix, count(*) AS n FROM binned GROUP BY ALL)
SELECT d.date, CAST(f.frame AS INTEGER) AS frame, CAST(y.iy AS INTEGER) AS iy, CAST(x.ix AS INTEGER) AS ix,
       coalesce(c.n, 0) AS n
FROM days d CROSS JOIN range(240) f(frame) CROSS JOIN range(32) y(iy) CROSS JOIN range(32) x(ix)
LEFT JOIN counts c ON c.date = d.date AND c.frame = f.frame AND c.iy = y.iy AND c.ix = x.ix
