-- Per-file validation report of the landed track points.
WITH raw AS (SELECT *, TRY_CAST(recTime AS DOUBLE) AS num FROM track_points),
per_file AS (
    SELECT src_file, count(*) AS rows,
           count(*) FILTER (WHERE num IS NULL) AS bad_time,
           count(*) FILTER (WHERE num IS NOT NULL AND num <> floor(num)) AS frac_time,
           count(*) FILTER (WHERE lat IS NULL OR lon IS NULL) AS no_pos,
           count(*) FILTER (WHERE alt IS NULL) AS no_alt,
           count(*) FILTER (WHERE acId IS NULL) AS no_callsign
    FROM raw GROUP BY src_file
),
d AS (SELECT DISTINCT src_file, line_no, num FROM raw),
scan AS (
    SELECT src_file, num,
           max(num) OVER (PARTITION BY src_file ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier
    FROM d
),
per_distinct AS (
    SELECT src_file, count(*) AS distinct_rows, count(*) FILTER (WHERE num < earlier) AS late FROM scan GROUP BY src_file
)
SELECT src_file, rows, rows - distinct_rows AS copies, bad_time, frac_time, no_pos, no_alt, no_callsign, late
FROM per_file JOIN per_distinct USING (src_file)
