-- Distinct other callsigns with target events within 2 degrees and theta seconds.
WITH ev AS (
    SELECT DISTINCT src_file, line_no,
           strptime(regexp_extract(src_file, '_(\d{8})[_.]', 1), '%Y%m%d')::DATE AS date,
           AcId AS ac_id, EvType AS ev_type, tEv AS t_ev,
           TRY_CAST(trunc(tMidnightSecs + tEv) AS BIGINT) AS te,
           Lat AS lat, Lon AS lon
    FROM flight_events
),
tg AS (SELECT * FROM ev WHERE ev_type IN ('EV_LOOP', 'EV_GOA'))
SELECT tg.src_file, tg.line_no,
       CAST(count(DISTINCT g.ac_id) FILTER (WHERE abs(g.t_ev - tg.t_ev) < 10) + coalesce(max(CASE WHEN g.ac_id IS NULL THEN 1 ELSE 0 END) FILTER (WHERE abs(g.t_ev - tg.t_ev) < 10), 0) - 1 AS INTEGER) AS ev_count_10,
       CAST(count(DISTINCT g.ac_id) FILTER (WHERE abs(g.t_ev - tg.t_ev) < 20) + coalesce(max(CASE WHEN g.ac_id IS NULL THEN 1 ELSE 0 END) FILTER (WHERE abs(g.t_ev - tg.t_ev) < 20), 0) - 1 AS INTEGER) AS ev_count_20,
       CAST(count(DISTINCT g.ac_id) FILTER (WHERE abs(g.t_ev - tg.t_ev) < 30) + coalesce(max(CASE WHEN g.ac_id IS NULL THEN 1 ELSE 0 END) FILTER (WHERE abs(g.t_ev - tg.t_ev) < 30), 0) - 1 AS INTEGER) AS ev_count_30,
       CAST(count(DISTINCT g.ac_id) FILTER (WHERE abs(g.t_ev - tg.t_ev) < 40) + coalesce(max(CASE WHEN g.ac_id IS NULL THEN 1 ELSE 0 END) FILTER (WHERE abs(g.t_ev - tg.t_ev) < 40), 0) - 1 AS INTEGER) AS ev_count_40,
       CAST(count(DISTINCT g.ac_id) FILTER (WHERE abs(g.t_ev - tg.t_ev) < 50) + coalesce(max(CASE WHEN g.ac_id IS NULL THEN 1 ELSE 0 END) FILTER (WHERE abs(g.t_ev - tg.t_ev) < 50), 0) - 1 AS INTEGER) AS ev_count_50,
       CAST(count(DISTINCT g.ac_id) FILTER (WHERE abs(g.t_ev - tg.t_ev) < 60) + coalesce(max(CASE WHEN g.ac_id IS NULL THEN 1 ELSE 0 END) FILTER (WHERE abs(g.t_ev - tg.t_ev) < 60), 0) - 1 AS INTEGER) AS ev_count_60,
       CAST(count(DISTINCT g.ac_id) FILTER (WHERE abs(g.t_ev - tg.t_ev) < 70) + coalesce(max(CASE WHEN g.ac_id IS NULL THEN 1 ELSE 0 END) FILTER (WHERE abs(g.t_ev - tg.t_ev) < 70), 0) - 1 AS INTEGER) AS ev_count_70,
       CAST(count(DISTINCT g.ac_id) FILTER (WHERE abs(g.t_ev - tg.t_ev) < 80) + coalesce(max(CASE WHEN g.ac_id IS NULL THEN 1 ELSE 0 END) FILTER (WHERE abs(g.t_ev - tg.t_ev) < 80), 0) - 1 AS INTEGER) AS ev_count_80,
       CAST(count(DISTINCT g.ac_id) FILTER (WHERE abs(g.t_ev - tg.t_ev) < 90) + coalesce(max(CASE WHEN g.ac_id IS NULL THEN 1 ELSE 0 END) FILTER (WHERE abs(g.t_ev - tg.t_ev) < 90), 0) - 1 AS INTEGER) AS ev_count_90,
       CAST(count(DISTINCT g.ac_id) FILTER (WHERE abs(g.t_ev - tg.t_ev) < 100) + coalesce(max(CASE WHEN g.ac_id IS NULL THEN 1 ELSE 0 END) FILTER (WHERE abs(g.t_ev - tg.t_ev) < 100), 0) - 1 AS INTEGER) AS ev_count_100,
       CAST(count(DISTINCT g.ac_id) FILTER (WHERE abs(g.t_ev - tg.t_ev) < 110) + coalesce(max(CASE WHEN g.ac_id IS NULL THEN 1 ELSE 0 END) FILTER (WHERE abs(g.t_ev - tg.t_ev) < 110), 0) - 1 AS INTEGER) AS ev_count_110,
       CAST(count(DISTINCT g.ac_id) FILTER (WHERE abs(g.t_ev - tg.t_ev) < 120) + coalesce(max(CASE WHEN g.ac_id IS NULL THEN 1 ELSE 0 END) FILTER (WHERE abs(g.t_ev - tg.t_ev) < 120), 0) - 1 AS INTEGER) AS ev_count_120
FROM tg LEFT JOIN tg AS g
  ON g.date = tg.date AND abs(g.lat - tg.lat) < 2 AND abs(g.lon - tg.lon) < 2 AND abs(g.t_ev - tg.t_ev) < 120
GROUP BY tg.src_file, tg.line_no
