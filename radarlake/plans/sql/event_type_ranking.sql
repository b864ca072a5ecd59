-- Event types per date by frequency.
WITH ev AS (
    SELECT DISTINCT src_file, line_no,
           strptime(regexp_extract(src_file, '_(\d{8})[_.]', 1), '%Y%m%d')::DATE AS date,
           AcId AS ac_id, EvType AS ev_type, tEv AS t_ev,
           TRY_CAST(trunc(tMidnightSecs + tEv) AS BIGINT) AS te,
           Lat AS lat, Lon AS lon
    FROM flight_events
),
c AS (SELECT date, ev_type, count(*) AS n FROM ev GROUP BY ALL)
SELECT date, ev_type, n, CAST(row_number() OVER (PARTITION BY date ORDER BY n DESC, ev_type ASC NULLS LAST) AS INTEGER) AS rank
FROM c
