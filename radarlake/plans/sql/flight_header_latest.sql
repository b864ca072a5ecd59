-- One current header per flight key.
WITH h AS (
    SELECT *, TRY_CAST(recTime AS DOUBLE) AS num,
           row_number() OVER (PARTITION BY fltKey
                              ORDER BY (TRY_CAST(recTime AS DOUBLE) IS NOT NULL) DESC, TRY_CAST(recTime AS DOUBLE) DESC,
                                       line_no DESC, src_file DESC) AS pos
    FROM flight_headers
)
SELECT fltKey AS flt_key, acId AS ac_id, acType AS ac_type, CASE WHEN Orig = '?' THEN NULL ELSE Orig END AS orig,
       Dest AS dest, TRY_CAST(trunc(num) AS BIGINT) AS rec_time
FROM h WHERE pos = 1
