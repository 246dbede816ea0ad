"""Reference SQL (DuckDB dialect) for the line-level jobs in :mod:`.lines`.

Each constant is a standalone query over tables registered as views under
their own names. The test suite runs them in DuckDB and compares the rows
with the Spark jobs.
"""

# Current version of every line, split into fields and parsed into a point.
PARSED_CURRENT_LINES = r"""
WITH cur AS (
  SELECT file_id, line_no, max(loaded_at) AS loaded_at,
         arg_max(line, loaded_at) AS line, arg_max_null(observed_at, loaded_at) AS observed_at
  FROM point_lines GROUP BY file_id, line_no
), sp AS (
  -- Fields split at commas outside double quotes: commas between an odd and
  -- the next even quote are masked before splitting and restored after.
  SELECT *, list_transform(
      string_split(array_to_string(list_transform(string_split(line, '"'),
          lambda s, i: CASE WHEN i % 2 = 0 THEN replace(s, ',', chr(1)) ELSE s END), '"'), ','),
      lambda s: replace(s, chr(1), ',')) AS parts
  FROM cur
), fc AS (
  SELECT *, CASE WHEN line = '' THEN 0 ELSE len(parts) END AS n_fields,
         parts[1] AS r1, parts[2] AS r2, parts[3] AS r3
  FROM sp
), ff AS (
  SELECT *,
    CASE WHEN n_fields >= 1 THEN CASE WHEN length(r1) >= 2 AND r1[1] = '"' AND r1[-1] = '"'
         THEN substring(r1, 2, length(r1) - 2) ELSE r1 END END AS f1,
    CASE WHEN n_fields >= 2 THEN CASE WHEN length(r2) >= 2 AND r2[1] = '"' AND r2[-1] = '"'
         THEN substring(r2, 2, length(r2) - 2) ELSE r2 END END AS f2,
    CASE WHEN n_fields >= 3 THEN CASE WHEN length(r3) >= 2 AND r3[1] = '"' AND r3[-1] = '"'
         THEN substring(r3, 2, length(r3) - 2) ELSE r3 END END AS f3
  FROM fc
), lt AS (
  SELECT *,
    CASE WHEN n_fields >= 2 THEN 'plain'
         WHEN n_fields = 1 AND contains(f1, ',') THEN 'packed' ELSE 'none' END AS layout,
    CASE WHEN n_fields = 1 AND contains(f1, ',') THEN split_part(f1, ',', 1) ELSE f1 END AS x_text,
    CASE WHEN n_fields >= 2 THEN f2
         WHEN n_fields = 1 AND contains(f1, ',') THEN split_part(f1, ',', 2) END AS y_text
  FROM ff
), tr AS (
  SELECT *,
    regexp_replace(x_text, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS xt,
    regexp_replace(y_text, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS yt
  FROM lt
), parsed AS (
  SELECT *,
    regexp_full_match(xt, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AS x_num,
    regexp_full_match(yt, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AS y_num,
    TRY_CAST(xt AS DOUBLE) AS xv, TRY_CAST(yt AS DOUBLE) AS yv
  FROM tr
), pts AS (
  SELECT *,
    CASE WHEN regexp_full_match(line, '[\x00-\x20]*') THEN 'empty'
         WHEN x_text IS NULL OR y_text IS NULL OR xt = '' OR yt = '' THEN 'missing_value'
         WHEN NOT (x_num AND y_num) THEN 'not_a_number'
         WHEN NOT coalesce(isfinite(xv) AND isfinite(yv), false) THEN 'not_finite'
         ELSE 'ok' END AS reason
  FROM parsed
)
"""

CLEAN_POINTS = PARSED_CURRENT_LINES + """
SELECT file_id, line_no, xv AS x, yv AS y FROM pts WHERE reason = 'ok'
"""

QUARANTINE_BAD_LINES = PARSED_CURRENT_LINES + """
SELECT file_id, line_no, loaded_at, reason, line FROM pts WHERE reason <> 'ok'
"""

SPLIT_CSV_FIELDS = PARSED_CURRENT_LINES + """
SELECT file_id, line_no, CAST(n_fields AS INTEGER) AS n_fields, f1, f2, f3 FROM pts
"""

RESOLVE_POINT_LAYOUT = PARSED_CURRENT_LINES + """
SELECT p.file_id, p.line_no, p.layout, p.x_text, p.y_text, f.layout AS claimed_layout,
       CASE WHEN f.layout IS NULL OR p.layout = 'none' THEN NULL ELSE p.layout = f.layout END
         AS matches_claim
FROM pts p LEFT JOIN point_files f USING (file_id)
"""

FIT_AXIS_BOUNDS = PARSED_CURRENT_LINES + """
SELECT file_id, count(*) AS n_points, min(xv) AS x_lo, max(xv) AS x_hi,
       min(yv) AS y_lo, max(yv) AS y_hi
FROM pts WHERE reason = 'ok' GROUP BY file_id
"""

CHOOSE_K = PARSED_CURRENT_LINES + """
SELECT file_id, count(*) AS n_points,
  CAST(CASE WHEN count(*) < 10000 THEN 100 WHEN count(*) < 50000 THEN 500
       ELSE least(500 + count(*) // 1000, 2000) END AS INTEGER) AS k
FROM pts WHERE reason = 'ok' GROUP BY file_id
"""

DISTINCT_POINT_COUNTS = PARSED_CURRENT_LINES + """
, pairs AS (
  SELECT file_id, xv + 0.0 AS x, yv + 0.0 AS y, count(*) AS m
  FROM pts WHERE reason = 'ok' GROUP BY ALL
)
SELECT file_id, sum(m)::BIGINT AS n_points, count(*) AS n_distinct,
       (sum(m) - count(*))::BIGINT AS n_repeated, max(m) AS max_multiplicity
FROM pairs GROUP BY file_id
"""

VALIDATE_POINT_FILES = PARSED_CURRENT_LINES + """
, per_file AS (
  SELECT file_id, count(*) AS n_lines, count(*) FILTER (WHERE reason = 'ok') AS n_points,
         count(*) FILTER (WHERE n_fields >= 2) AS n_plain,
         count(*) FILTER (WHERE layout = 'packed') AS n_packed
  FROM pts GROUP BY file_id
)
SELECT coalesce(p.file_id, f.file_id) AS file_id, f.file_id IS NOT NULL AS listed,
       f.declared_lines, f.layout AS claimed_layout,
       coalesce(n_lines, 0) AS n_lines, coalesce(n_points, 0) AS n_points,
       coalesce(n_lines, 0) - coalesce(n_points, 0) AS n_bad,
       coalesce(n_plain, 0) AS n_plain, coalesce(n_packed, 0) AS n_packed,
       CASE WHEN f.declared_lines IS NULL THEN NULL ELSE coalesce(n_lines, 0) = f.declared_lines END
         AS count_ok,
       CASE WHEN f.layout = 'plain' THEN coalesce(n_packed, 0) = 0
            WHEN f.layout = 'packed' THEN coalesce(n_plain, 0) = 0 END AS layout_ok
FROM per_file p FULL OUTER JOIN point_files f USING (file_id)
"""

CURRENT_LINES = """
SELECT file_id, line_no, max(loaded_at) AS loaded_at,
       arg_max_null(observed_at, loaded_at) AS observed_at, arg_max(line, loaded_at) AS line,
       count(*) AS n_deliveries, count(DISTINCT loaded_at) AS n_versions,
       min(loaded_at) AS first_loaded_at
FROM point_lines GROUP BY file_id, line_no
"""

VIEWPORT_POINTS = PARSED_CURRENT_LINES + """
SELECT file_id, line_no, xv AS x, yv AS y FROM pts
WHERE reason = 'ok' AND xv BETWEEN 0 AND 6 AND yv BETWEEN 0 AND 1100
"""

LATE_LINE_REPORT = """
SELECT file_id, CAST(loaded_at AS DATE) AS load_day, count(*) AS n_rows,
       count(*) FILTER (WHERE observed_at IS NULL) AS n_no_time,
       count(*) FILTER (WHERE loaded_at > observed_at + INTERVAL 2 HOUR) AS n_late,
       CAST(trunc(max(epoch_us(loaded_at) - epoch_us(observed_at)) / 1000000) AS BIGINT)
         AS max_delay_s
FROM point_lines GROUP BY ALL
"""

BAD_LINE_RATE_BY_SOURCE = PARSED_CURRENT_LINES + """
SELECT f.source, CAST(p.loaded_at AS DATE) AS load_day, p.reason, count(*) AS n_lines,
       count(DISTINCT p.file_id) AS n_files
FROM pts p LEFT JOIN point_files f USING (file_id) GROUP BY ALL
"""

MISSING_LINE_RANGES = """
WITH RECURSIVE present AS (
  SELECT DISTINCT file_id, line_no FROM point_lines
), bounds AS (
  SELECT p.file_id, greatest(max(p.line_no), coalesce(max(f.declared_lines), max(p.line_no))) AS hi
  FROM present p LEFT JOIN point_files f USING (file_id) GROUP BY p.file_id
), expected AS (
  SELECT file_id, unnest(range(1, hi + 1)) AS line_no FROM bounds WHERE hi >= 1
), missing AS (
  SELECT e.file_id, e.line_no FROM expected e
  ANTI JOIN present p ON p.file_id = e.file_id AND p.line_no = e.line_no
), runs AS (
  SELECT file_id, line_no,
         line_no - row_number() OVER (PARTITION BY file_id ORDER BY line_no) AS grp
  FROM missing
)
SELECT file_id, min(line_no) AS gap_start, max(line_no) AS gap_end,
       max(line_no) - min(line_no) + 1 AS n_missing
FROM runs GROUP BY file_id, grp
"""

# Every clean point scaled to the unit square by its own file's bounds.
SCALED_CLEAN_POINTS = PARSED_CURRENT_LINES + """
, clean AS (
  SELECT file_id, line_no, xv AS x, yv AS y FROM pts WHERE reason = 'ok'
), bounds AS (
  SELECT file_id, min(x) AS x_lo, max(x) AS x_hi, min(y) AS y_lo, max(y) AS y_hi
  FROM clean GROUP BY file_id
), scaled AS (
  SELECT c.file_id, c.line_no, c.x, c.y,
         CASE WHEN b.x_hi = b.x_lo THEN 0.5 ELSE (c.x - b.x_lo) / (b.x_hi - b.x_lo) END AS u,
         CASE WHEN b.y_hi = b.y_lo THEN 0.5 ELSE (c.y - b.y_lo) / (b.y_hi - b.y_lo) END AS v
  FROM clean c JOIN bounds b USING (file_id)
)
"""

SCALE_POINTS = SCALED_CLEAN_POINTS + """
SELECT file_id, line_no, x, y, u, v, [u, v] AS features FROM scaled
"""

SEED_CANDIDATES_GRID = SCALED_CLEAN_POINTS + """
, cells AS (
  SELECT file_id, u, v,
         least(CAST(floor(64 * u) AS INTEGER), 63) AS ix,
         least(CAST(floor(64 * v) AS INTEGER), 63) AS iy
  FROM scaled
), ordered AS (
  SELECT *, row_number() OVER (PARTITION BY file_id, ix, iy ORDER BY u, v) AS rn,
         count(*) OVER (PARTITION BY file_id, ix, iy) AS n_points
  FROM cells
)
SELECT file_id, ix, iy, u, v, n_points FROM ordered WHERE rn = 1
"""
