-- Exact callsigns and points of the 24 hours up to each hour, per one-degree cell.
WITH p AS (
    SELECT DISTINCT src_file, line_no, acId AS ac_id, CAST(floor(lat) AS INT) AS ilat, CAST(floor(lon) AS INT) AS ilon,
           CAST(floor(TRY_CAST(trunc(TRY_CAST(recTime AS DOUBLE)) AS BIGINT) / 3600) AS BIGINT) AS hour
    FROM track_points
    WHERE acId IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AND TRY_CAST(recTime AS DOUBLE) IS NOT NULL
),
hours AS (SELECT unnest(generate_series(min(hour), max(hour))) AS hour FROM p)
SELECT h.hour, p.ilat, p.ilon, count(DISTINCT p.ac_id) AS n_callsigns, count(*) AS n_points
FROM hours h JOIN p ON p.hour BETWEEN h.hour - 23 AND h.hour GROUP BY ALL
