-- UTC timestamp and fractional time of every point.
WITH p AS (
    SELECT DISTINCT src_file, line_no, acId AS ac_id,
           TRY_CAST(trunc(TRY_CAST(recTime AS DOUBLE)) AS BIGINT) AS t,
           TRY_CAST(recTime AS DOUBLE) AS time
    FROM track_points
)
SELECT src_file, line_no, ac_id, t, make_timestamp(t * 1000000) AS ts, time FROM p
