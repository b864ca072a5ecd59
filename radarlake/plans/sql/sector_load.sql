-- Load of each control sector per quarter hour.
WITH p AS (
    SELECT DISTINCT fltKey AS flt, src_file, line_no, TRY_CAST(trunc(TRY_CAST(recTime AS DOUBLE)) AS BIGINT) AS t, controllingFac AS facility, controllingSec AS sector
    FROM track_points WHERE controllingFac IS NOT NULL AND controllingSec IS NOT NULL AND TRY_CAST(trunc(TRY_CAST(recTime AS DOUBLE)) AS BIGINT) IS NOT NULL
),
marked AS (
    SELECT *, CASE WHEN lag(facility) OVER w = facility AND lag(sector) OVER w = sector THEN 0 ELSE 1 END AS entry FROM p
    WINDOW w AS (PARTITION BY flt ORDER BY t, src_file, line_no)
),
quarters AS (
    SELECT facility, sector, CAST(floor(t / 900) * 900 AS BIGINT) AS t_start, count(DISTINCT flt) AS flights,
           CAST(sum(entry) AS BIGINT) AS entries
    FROM marked GROUP BY ALL
),
minutes AS (SELECT facility, sector, CAST(floor(t / 60) * 60 AS BIGINT) AS minute, count(DISTINCT flt) AS n FROM p GROUP BY ALL),
peaks AS (SELECT facility, sector, CAST(floor(minute / 900) * 900 AS BIGINT) AS t_start, max(n) AS peak FROM minutes GROUP BY ALL)
SELECT facility, sector, t_start, flights, peak, entries FROM quarters JOIN peaks USING (facility, sector, t_start)
