-- Density clusters of loops and go-arounds: radius 0.1 degrees, cores with 5 neighbours.
WITH RECURSIVE e AS (
    SELECT DISTINCT src_file, line_no, EvType AS ev_type, Lat AS lat, Lon AS lon FROM flight_events
    WHERE EvType IN ('EV_LOOP', 'EV_GOA') AND Lat IS NOT NULL AND Lon IS NOT NULL
),
numbered AS (SELECT *, row_number() OVER (ORDER BY src_file, line_no) AS id FROM e),
near AS (
    SELECT a.id AS a, b.id AS b, sqrt((a.lat - b.lat) * (a.lat - b.lat) + (a.lon - b.lon) * (a.lon - b.lon)) AS dist
    FROM numbered a JOIN numbered b ON sqrt((a.lat - b.lat) * (a.lat - b.lat) + (a.lon - b.lon) * (a.lon - b.lon)) <= 0.1
),
core AS (SELECT a AS id FROM near GROUP BY a HAVING count(*) >= 5),
reached AS (
    SELECT id AS a, id AS b FROM core
    UNION
    SELECT r.a, n.b FROM reached r JOIN near n ON n.a = r.b JOIN core c ON c.id = n.b
),
spot AS (SELECT a AS id, min(b) AS first FROM reached GROUP BY a),
nearest AS (
    SELECT n.a AS id, n.b AS core, row_number() OVER (PARTITION BY n.a ORDER BY n.dist, n.b) AS pos
    FROM near n JOIN core c ON c.id = n.b WHERE n.a NOT IN (SELECT id FROM core)
)
SELECT x.src_file, x.line_no, x.ev_type, x.lat, x.lon, c.id IS NOT NULL AS is_core, f.src_file AS spot_file, f.line_no AS spot_line
FROM numbered x LEFT JOIN core c ON c.id = x.id LEFT JOIN nearest n ON n.id = x.id AND n.pos = 1
LEFT JOIN spot s ON s.id = coalesce(c.id, n.core) LEFT JOIN numbered f ON f.id = s.first
