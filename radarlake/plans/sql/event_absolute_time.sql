-- Every distinct event with absolute epoch time and file date.
WITH ev AS (
    SELECT DISTINCT src_file, line_no,
           strptime(regexp_extract(src_file, '_(\d{8})[_.]', 1), '%Y%m%d')::DATE AS date,
           AcId AS ac_id, EvType AS ev_type, tEv AS t_ev,
           TRY_CAST(trunc(tMidnightSecs + tEv) AS BIGINT) AS te,
           Lat AS lat, Lon AS lon
    FROM flight_events
)
SELECT src_file, line_no, date, ac_id, ev_type, te, make_timestamp(te * 1000000) AS ts, lat, lon FROM ev
