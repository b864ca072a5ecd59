-- Legs of each callsign: points in time order, cut where over 600 seconds pass between two of them.
WITH p AS (
    SELECT DISTINCT acId AS ac_id, src_file, line_no, TRY_CAST(trunc(TRY_CAST(recTime AS DOUBLE)) AS BIGINT) AS t, alt
    FROM track_points WHERE acId IS NOT NULL AND TRY_CAST(trunc(TRY_CAST(recTime AS DOUBLE)) AS BIGINT) IS NOT NULL
),
marked AS (
    SELECT *, CASE WHEN t - lag(t) OVER w <= 600 THEN 0 ELSE 1 END AS starts FROM p
    WINDOW w AS (PARTITION BY ac_id ORDER BY t, src_file, line_no)
),
legs AS (
    SELECT *, sum(starts) OVER (PARTITION BY ac_id ORDER BY t, src_file, line_no ROWS UNBOUNDED PRECEDING)::BIGINT AS leg FROM marked
),
ends AS (
    SELECT *, first_value(alt) OVER w AS first_alt, last_value(alt) OVER w AS last_alt FROM legs
    WINDOW w AS (PARTITION BY ac_id, leg ORDER BY t, src_file, line_no ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
)
SELECT ac_id, leg, min(t) AS t_first, max(t) AS t_last, count(*) AS n,
       CASE WHEN any_value(first_alt) = 10.06 THEN 'departure' WHEN any_value(last_alt) = 10.06 THEN 'arrival' ELSE 'unknown' END AS flow
FROM ends GROUP BY ac_id, leg
