-- Each flight's first full circle: 360 degrees of turns to one side within 1200 seconds.
WITH p AS (
    SELECT DISTINCT fltKey AS flt, src_file, line_no, TRY_CAST(trunc(TRY_CAST(recTime AS DOUBLE)) AS BIGINT) AS t, CAST(round(course * 10) AS BIGINT) AS c
    FROM track_points WHERE TRY_CAST(trunc(TRY_CAST(recTime AS DOUBLE)) AS BIGINT) IS NOT NULL AND course IS NOT NULL
),
steps AS (
    SELECT *, row_number() OVER w AS i, coalesce(((c - lag(c) OVER w + 1800) % 3600 + 3600) % 3600 - 1800, 0) AS turn
    FROM p WINDOW w AS (PARTITION BY flt ORDER BY t, src_file, line_no)
),
s AS (SELECT *, sum(turn) OVER (PARTITION BY flt ORDER BY i) AS turned FROM steps),
circles AS (
    SELECT b.flt, a.t AS t_start, b.t AS t_end, b.turned - a.turned AS turned,
        row_number() OVER (PARTITION BY b.flt ORDER BY b.i, a.i DESC) AS pos
    FROM s a JOIN s b ON a.flt = b.flt AND a.i < b.i AND b.t - a.t <= 1200 AND abs(b.turned - a.turned) >= 3600
),
loops AS (
    SELECT split_part(lKey, '-', 1) AS flt, count(*) AS n
    FROM (SELECT DISTINCT src_file, line_no, lKey FROM flight_events WHERE EvType = 'EV_LOOP') GROUP BY 1
)
SELECT c.flt AS flt_key, t_start, t_end, CASE WHEN turned > 0 THEN 'right' ELSE 'left' END AS direction, coalesce(n, 0) AS n_loop
FROM circles c LEFT JOIN loops l ON l.flt = CAST(c.flt AS VARCHAR) WHERE pos = 1
