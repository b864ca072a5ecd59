-- Format version and line count of every raw file.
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
n AS (SELECT file_name, count(*) AS n_lines FROM iff_lines GROUP BY file_name)
SELECT n.file_name, vn.version, vn.major, vn.minor, n.n_lines FROM n LEFT JOIN vn USING (file_name)
