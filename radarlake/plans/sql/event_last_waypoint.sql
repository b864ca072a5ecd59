-- The latest pass of a fix by the flight of each loop or go-around, up to the event.
WITH e AS (
    SELECT DISTINCT src_file, line_no, EvType AS ev_type, CAST(trunc(tMidnightSecs + tEv) AS BIGINT) AS te,
           TRY_CAST(split_part(lKey, '-', 1) AS BIGINT) AS flt
    FROM flight_events WHERE EvType IN ('EV_LOOP', 'EV_GOA')
),
passes AS (
    SELECT p.fltKey AS flt, TRY_CAST(trunc(TRY_CAST(recTime AS DOUBLE)) AS BIGINT) AS t, w.waypoint, w.airport,
           sqrt((p.lat - w.lat) * (p.lat - w.lat) + (p.lon - w.lon) * (p.lon - w.lon)) AS dist
    FROM track_points p CROSS JOIN waypoints w
),
ranked AS (
    SELECT e.*, p.waypoint, p.airport, p.t AS t_pass,
           row_number() OVER (PARTITION BY e.src_file, e.line_no ORDER BY p.t DESC NULLS LAST, p.dist, p.waypoint) AS pos
    FROM e LEFT JOIN passes p ON p.flt = e.flt AND p.t <= e.te AND p.dist < 0.01
)
SELECT src_file, line_no, ev_type, te, waypoint, airport, t_pass FROM ranked WHERE pos = 1
