-- Track, latest header and events of each flight.
WITH p AS (
    SELECT DISTINCT fltKey AS flt, src_file, line_no, TRY_CAST(trunc(TRY_CAST(recTime AS DOUBLE)) AS BIGINT) AS t, lat, lon, alt FROM track_points
),
placed AS (
    SELECT *, lag(lat) OVER w AS lat0, lag(lon) OVER w AS lon0 FROM p
    WHERE t IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
    WINDOW w AS (PARTITION BY flt ORDER BY t, src_file, line_no)
),
steps AS (
    SELECT flt, coalesce(sum(2 * 6373.0 * atan2(
               sqrt(sin(radians(lat - lat0) / 2) ^ 2 + cos(radians(lat0)) * cos(radians(lat)) * sin(radians(lon - lon0) / 2) ^ 2),
               sqrt(1 - (sin(radians(lat - lat0) / 2) ^ 2 + cos(radians(lat0)) * cos(radians(lat)) * sin(radians(lon - lon0) / 2) ^ 2)))), 0) AS km
    FROM placed GROUP BY flt
),
extent AS (SELECT flt, count(*) AS n_points, min(t) AS t_first, max(t) AS t_last, max(alt) * 100 AS max_alt FROM p GROUP BY flt),
header AS (
    SELECT *, row_number() OVER (PARTITION BY fltKey ORDER BY TRY_CAST(recTime AS DOUBLE) DESC NULLS LAST, line_no DESC,
                                 src_file DESC) AS pos
    FROM flight_headers
),
e AS (
    SELECT TRY_CAST(split_part(lKey, '-', 1) AS BIGINT) AS flt, count(*) AS n_events,
           count(*) FILTER (EvType = 'EV_LOOP') AS n_loop, count(*) FILTER (EvType = 'EV_GOA') AS n_goa
    FROM (SELECT DISTINCT src_file, line_no, lKey, EvType FROM flight_events) GROUP BY 1
)
SELECT x.flt AS flt_key, nullif(h.acId, '?') AS ac_id, nullif(h.acType, '?') AS ac_type, nullif(h.Orig, '?') AS orig,
       nullif(h.Dest, '?') AS dest, n_points, t_first, t_last, max_alt, coalesce(km, 0) AS km,
       coalesce(n_events, 0) AS n_events, coalesce(n_loop, 0) AS n_loop, coalesce(n_goa, 0) AS n_goa
FROM extent x LEFT JOIN steps s ON s.flt = x.flt LEFT JOIN header h ON h.fltKey = x.flt AND h.pos = 1 LEFT JOIN e ON e.flt = x.flt
