-- Typed aircraft-state records (type 9).
WITH s AS (
    SELECT file_name, line_no, line, string_split(line, ',') AS f,
           TRY_CAST(regexp_replace(string_split(line, ',')[1], '^\s+|\s+$', '', 'g') AS INTEGER) AS rec_type
    FROM iff_lines
),
v AS (
    SELECT file_name,
           CASE WHEN TRY_CAST(regexp_replace(f[1], '^\s+|\s+$', '', 'g') AS INTEGER) = 1
                THEN regexp_replace(f[3], '^\s+|\s+$', '', 'g') END AS version
    FROM s WHERE line_no = 1
),
vn AS (
    SELECT file_name, version,
           CASE WHEN strpos(version, '.') > 0 THEN TRY_CAST(regexp_replace(split_part(version, '.', 1), '^\s+|\s+$', '', 'g') AS INTEGER) END AS major,
           CASE WHEN strpos(version, '.') > 0 THEN TRY_CAST(regexp_replace(substr(version, strpos(version, '.') + 1), '^\s+|\s+$', '', 'g') AS INTEGER) END AS minor
    FROM v
),
sv AS (SELECT s.*, vn.major, vn.minor, coalesce(vn.major > 2 OR (vn.major = 2 AND vn.minor >= 13), false) AS v213
       FROM s LEFT JOIN vn USING (file_name))
SELECT file_name, line_no, TRY_CAST(f[2] AS DOUBLE) AS time, TRY_CAST(f[3] AS BIGINT) AS flt_key, f[8] AS callsign,
       TRY_CAST(f[10] AS DOUBLE) AS latitude, TRY_CAST(f[11] AS DOUBLE) AS longitude,
       TRY_CAST(f[12] AS DOUBLE) * 100 AS altitude, TRY_CAST(f[13] AS DOUBLE) AS pitch,
       TRY_CAST(f[14] AS DOUBLE) AS heading, TRY_CAST(f[15] AS DOUBLE) AS roll,
       TRY_CAST(f[16] AS DOUBLE) AS true_airspeed, f[17] AS phase
FROM sv WHERE rec_type = 9
