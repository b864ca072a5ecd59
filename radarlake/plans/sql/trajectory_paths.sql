-- Time-ordered path per classified callsign and date.
WITH p AS (
    SELECT DISTINCT src_file, line_no,
           strptime(regexp_extract(src_file, '_(\d{8})[_.]', 1), '%Y%m%d')::DATE AS date,
           acId AS ac_id,
           TRY_CAST(trunc(TRY_CAST(recTime AS DOUBLE)) AS BIGINT) AS t,
           lat, lon, alt
    FROM track_points
),
ends AS (
    SELECT date, ac_id, alt,
           row_number() OVER (PARTITION BY date, ac_id ORDER BY t, line_no, src_file) AS first_pos,
           row_number() OVER (PARTITION BY date, ac_id ORDER BY t DESC, line_no DESC, src_file DESC) AS last_pos
    FROM p WHERE ac_id IS NOT NULL AND t IS NOT NULL
),
flows AS (
    SELECT date, ac_id,
           CASE WHEN max(CASE WHEN first_pos = 1 THEN alt END) = 10.06 THEN 'departure'
                WHEN max(CASE WHEN last_pos = 1 THEN alt END) = 10.06 THEN 'arrival'
                ELSE 'unknown' END AS flow
    FROM ends GROUP BY date, ac_id
),
paths AS (
    SELECT date, ac_id, count(*) AS n,
           list({'t': t, 'lat': lat, 'lon': lon, 'alt': alt} ORDER BY t, line_no, src_file) AS path
    FROM p WHERE ac_id IS NOT NULL AND t IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
    GROUP BY date, ac_id
)
SELECT f.date, f.ac_id, f.flow, coalesce(paths.n, 0) AS n, coalesce(paths.path, []) AS path
FROM flows f LEFT JOIN paths USING (date, ac_id)
