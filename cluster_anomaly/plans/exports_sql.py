"""Reference SQL (DuckDB dialect) for reading labelled exports back.

Each constant is a standalone query over tables registered as views under
their own names; the test suite compares it with the Spark jobs.
"""

# Export lines read as the plotting step reads them; files with any bad
# line are dropped whole.
ACCEPTED_EXPORT_LINES = r"""
WITH p AS (
  SELECT export_id, label, line_no, line,
         regexp_full_match(line, '[\x00-\x20]*') AS skipped,
         string_split(line, ',') AS parts
  FROM exported_points
), q AS (
  SELECT *, len(parts) AS n,
         regexp_replace(parts[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS xt,
         regexp_replace(parts[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS yt
  FROM p
), r AS (
  SELECT *, TRY_CAST(xt AS DOUBLE) AS x, TRY_CAST(yt AS DOUBLE) AS y,
         coalesce(n = 2
           AND regexp_full_match(xt, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
           AND regexp_full_match(yt, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
           AND isfinite(TRY_CAST(xt AS DOUBLE)) AND isfinite(TRY_CAST(yt AS DOUBLE)), false) AS ok
  FROM q
), bad AS (
  SELECT DISTINCT export_id, label FROM r WHERE NOT skipped AND NOT ok
), acc AS (
  SELECT r.export_id, r.label, r.line_no, r.x, r.y
  FROM r ANTI JOIN bad ON r.export_id = bad.export_id AND r.label = bad.label
  WHERE NOT r.skipped
)
"""

READ_LABELLED_POINTS = ACCEPTED_EXPORT_LINES + """
SELECT export_id, label, line_no, x, y FROM acc
"""

REJECTED_LABEL_FILES = ACCEPTED_EXPORT_LINES + """
SELECT export_id, label, min(line_no) AS line_no, arg_min(line, line_no) AS line
FROM r WHERE NOT skipped AND NOT ok GROUP BY export_id, label
"""

DENSITY_GRID = ACCEPTED_EXPORT_LINES + """
SELECT export_id, label,
       CAST(least(floor((x * 60) / 6), 59) AS INTEGER) AS ix,
       CAST(least(floor((y * 55) / 1100), 54) AS INTEGER) AS iy,
       count(*) AS n_points
FROM acc WHERE x BETWEEN 0 AND 6 AND y BETWEEN 0 AND 1100
GROUP BY ALL
"""
