-- Events by type between the previous target event (inclusive) and each target event.
WITH ev AS (
    SELECT DISTINCT src_file, line_no,
           strptime(regexp_extract(src_file, '_(\d{8})[_.]', 1), '%Y%m%d')::DATE AS date,
           AcId AS ac_id, EvType AS ev_type, tEv AS t_ev,
           TRY_CAST(trunc(tMidnightSecs + tEv) AS BIGINT) AS te,
           Lat AS lat, Lon AS lon
    FROM flight_events
),
tg AS (
    SELECT src_file, line_no, lag(line_no) OVER (PARTITION BY src_file ORDER BY line_no) AS prev
    FROM ev WHERE ev_type IN ('EV_LOOP', 'EV_GOA')
)
SELECT tg.src_file, tg.line_no, ev.ev_type, count(*) AS n
FROM tg JOIN ev ON ev.src_file = tg.src_file AND ev.line_no < tg.line_no
               AND (tg.prev IS NULL OR ev.line_no >= tg.prev)
GROUP BY ALL
