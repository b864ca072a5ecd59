-- Track points of the same date in the closed 2-degree box before each target event.
WITH p AS (
    SELECT DISTINCT src_file, line_no,
           strptime(regexp_extract(src_file, '_(\d{8})[_.]', 1), '%Y%m%d')::DATE AS date,
           acId AS ac_id,
           TRY_CAST(trunc(TRY_CAST(recTime AS DOUBLE)) AS BIGINT) AS t,
           lat, lon, alt
    FROM track_points
),
ev AS (
    SELECT DISTINCT src_file, line_no,
           strptime(regexp_extract(src_file, '_(\d{8})[_.]', 1), '%Y%m%d')::DATE AS date,
           AcId AS ac_id, EvType AS ev_type, tEv AS t_ev,
           TRY_CAST(trunc(tMidnightSecs + tEv) AS BIGINT) AS te,
           Lat AS lat, Lon AS lon
    FROM flight_events
),
tg AS (SELECT * FROM ev WHERE ev_type IN ('EV_LOOP', 'EV_GOA')),
q AS (SELECT * FROM p WHERE t IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL)
SELECT tg.src_file, tg.line_no,
       count(q.t) FILTER (WHERE q.t >= tg.te - 10) AS ac_count_10,
       count(q.t) FILTER (WHERE q.t >= tg.te - 20) AS ac_count_20,
       count(q.t) FILTER (WHERE q.t >= tg.te - 30) AS ac_count_30,
       count(q.t) FILTER (WHERE q.t >= tg.te - 40) AS ac_count_40,
       count(q.t) FILTER (WHERE q.t >= tg.te - 50) AS ac_count_50,
       count(q.t) FILTER (WHERE q.t >= tg.te - 60) AS ac_count_60,
       count(q.t) FILTER (WHERE q.t >= tg.te - 70) AS ac_count_70,
       count(q.t) FILTER (WHERE q.t >= tg.te - 80) AS ac_count_80,
       count(q.t) FILTER (WHERE q.t >= tg.te - 90) AS ac_count_90,
       count(q.t) FILTER (WHERE q.t >= tg.te - 100) AS ac_count_100,
       count(q.t) FILTER (WHERE q.t >= tg.te - 110) AS ac_count_110,
       count(q.t) FILTER (WHERE q.t >= tg.te - 120) AS ac_count_120
FROM tg LEFT JOIN q
  ON q.date = tg.date AND q.t >= tg.te - 120 AND q.t < tg.te
 AND q.lat BETWEEN coalesce(tg.lat, 0) - 2 AND coalesce(tg.lat, 0) + 2 AND q.lon BETWEEN coalesce(tg.lon, 0) - 2 AND coalesce(tg.lon, 0) + 2
GROUP BY tg.src_file, tg.line_no
