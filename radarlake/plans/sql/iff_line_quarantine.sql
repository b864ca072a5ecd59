-- Raw lines that cannot be read as a known record, with the first reason that applies.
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
       FROM s LEFT JOIN vn USING (file_name)),
r AS (
    SELECT file_name, line_no, line,
           CASE WHEN regexp_matches(line, '^\s*$') THEN 'empty'
                WHEN rec_type IS NULL OR rec_type < 0 OR rec_type > 10 THEN 'bad_type'
                WHEN major IS NULL OR minor IS NULL THEN 'no_version'
                WHEN rec_type IN (2, 3, 4, 7, 8, 9, 10)
                 AND (TRY_CAST(f[3] AS DOUBLE) IS NULL OR TRY_CAST(f[2] AS DOUBLE) IS NULL) THEN 'bad_key'
           END AS reason
    FROM sv
)
SELECT file_name, line_no, reason, line FROM r WHERE reason IS NOT NULL
