-- The five track points nearest to each approach fix and each flight event.
WITH sites AS (
    SELECT waypoint AS site, lat, lon FROM waypoints
    UNION ALL
    SELECT DISTINCT src_file || ':' || line_no, Lat, Lon FROM flight_events WHERE Lat IS NOT NULL AND Lon IS NOT NULL
),
p AS (
    SELECT DISTINCT src_file, line_no, acId AS ac_id, TRY_CAST(trunc(TRY_CAST(recTime AS DOUBLE)) AS BIGINT) AS t, lat, lon
    FROM track_points WHERE lat IS NOT NULL AND lon IS NOT NULL
),
pairs AS (
    SELECT site, src_file, line_no, ac_id, t, sqrt((s.lat - p.lat) * (s.lat - p.lat) + (s.lon - p.lon) * (s.lon - p.lon)) AS dist
    FROM sites s CROSS JOIN p
),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY site ORDER BY dist, src_file, line_no) AS INT) AS rank FROM pairs)
SELECT site, rank, src_file, line_no, ac_id, t, dist FROM ranked WHERE rank <= 5
