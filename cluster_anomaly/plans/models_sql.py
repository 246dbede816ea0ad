"""Reference SQL (DuckDB dialect) for the saved-model scoring jobs in :mod:`.models`.

Each constant is a standalone query over tables registered as views under
their own names. The points are the clean points of the line-level SQL;
every point is scaled by each model of its file and assigned to the nearest
of the model's centres, the lowest ``cluster_id`` winning an exact tie.
"""

from .lines_sql import PARSED_CURRENT_LINES

# Every clean point under every model of its file, with its nearest centre,
# its cluster's size and spread, and the size profile of the model.
SCORED_POINTS = PARSED_CURRENT_LINES + """
, clean AS (
  SELECT file_id, line_no, xv AS x, yv AS y FROM pts WHERE reason = 'ok'
), scaled AS (
  SELECT m.model_id, m.file_id, c.line_no, c.x, c.y, m.gap_ratio, m.distance_ratio,
         CASE WHEN m.x_hi = m.x_lo THEN 0.5 ELSE (c.x - m.x_lo) / (m.x_hi - m.x_lo) END AS u,
         CASE WHEN m.y_hi = m.y_lo THEN 0.5 ELSE (c.y - m.y_lo) / (m.y_hi - m.y_lo) END AS v
  FROM clean c JOIN models m ON c.file_id = m.file_id
), centre AS (
  SELECT DISTINCT model_id, cluster_id, cx, cy FROM model_centres
), dist AS (
  SELECT s.*, mc.cluster_id,
         (s.u - mc.cx) * (s.u - mc.cx) + (s.v - mc.cy) * (s.v - mc.cy) AS d,
         row_number() OVER (PARTITION BY s.model_id, s.line_no
                            ORDER BY (s.u - mc.cx) * (s.u - mc.cx) + (s.v - mc.cy) * (s.v - mc.cy),
                                     mc.cluster_id) AS rn
  FROM scaled s JOIN centre mc ON s.model_id = mc.model_id
), assigned AS (
  SELECT model_id, file_id, line_no, x, y, u, v, gap_ratio, distance_ratio, cluster_id,
         d AS sq_dist
  FROM dist WHERE rn = 1
), spread AS (
  SELECT model_id, cluster_id, count(*) AS n_points, avg(sq_dist) AS mean_sq_dist
  FROM assigned GROUP BY model_id, cluster_id
), ranked AS (
  SELECT sp.*, m.gap_ratio,
         row_number() OVER w - 1 AS size_rank,
         lead(n_points) OVER w AS next_size
  FROM spread sp JOIN models m USING (model_id)
  WINDOW w AS (PARTITION BY model_id ORDER BY n_points DESC, cluster_id)
), profile AS (
  SELECT model_id, cluster_id, n_points, size_rank, next_size,
         CAST(n_points AS DOUBLE) / next_size AS size_ratio,
         min(CASE WHEN CAST(n_points AS DOUBLE) / next_size >= gap_ratio THEN size_rank END)
             OVER (PARTITION BY model_id) AS cut_rank
  FROM ranked
), scored AS (
  SELECT a.model_id, a.file_id, a.line_no, a.x, a.y, a.u, a.v, a.cluster_id, p.n_points,
         a.sq_dist, s.mean_sq_dist,
         CASE WHEN s.mean_sq_dist = 0 THEN NULL ELSE a.sq_dist / s.mean_sq_dist END AS dist_ratio,
         coalesce(p.size_rank > p.cut_rank, false) AS is_small_cluster,
         a.distance_ratio
  FROM assigned a
  JOIN spread s USING (model_id, cluster_id)
  JOIN profile p USING (model_id, cluster_id)
)
"""

ASSIGN_NEAREST_CENTRE = SCORED_POINTS + """
SELECT model_id, file_id, line_no, u, v, cluster_id, sq_dist FROM assigned
"""

CLUSTER_SIZES = SCORED_POINTS + """
SELECT model_id, cluster_id, n_points FROM spread
"""

CLUSTER_SPREAD = SCORED_POINTS + """
SELECT model_id, cluster_id, n_points, mean_sq_dist FROM spread
"""

CLUSTER_SIZE_PROFILE = SCORED_POINTS + """
SELECT model_id, cluster_id, n_points, size_rank, next_size, size_ratio,
       coalesce(size_rank > cut_rank, false) AS is_small_cluster
FROM profile
"""

FIRST_SIZE_GAP = SCORED_POINTS + """
SELECT model_id, count(*) AS n_clusters, min(cut_rank) AS cut_rank,
       min(CASE WHEN size_rank = cut_rank THEN n_points END) AS cut_size,
       count(*) FILTER (WHERE size_rank > cut_rank) AS n_small_clusters,
       coalesce(sum(n_points) FILTER (WHERE size_rank > cut_rank), 0) AS n_small_points
FROM profile GROUP BY model_id
"""

SCORE_FILE_WITH_MODEL = SCORED_POINTS + """
SELECT model_id, file_id, line_no, x, y, u, v, cluster_id, n_points, sq_dist, mean_sq_dist,
       dist_ratio, is_small_cluster,
       coalesce(dist_ratio >= distance_ratio, false) AS is_distant,
       is_small_cluster OR coalesce(dist_ratio >= distance_ratio, false) AS is_outlier
FROM scored
"""

SMALL_CLUSTER_OUTLIERS = SCORED_POINTS + """
SELECT model_id, file_id, line_no, x, y, cluster_id, n_points AS cluster_size
FROM scored WHERE is_small_cluster
"""

DISTANCE_OUTLIERS = SCORED_POINTS + """
SELECT model_id, file_id, line_no, x, y, cluster_id, sq_dist, mean_sq_dist, dist_ratio
FROM scored WHERE dist_ratio >= distance_ratio
"""

CHECK_SUMMARY = SCORED_POINTS + """
, counts AS (
  SELECT model_id, count(*) AS n_points,
         count(*) FILTER (WHERE is_small_cluster) AS n_small,
         count(*) FILTER (WHERE dist_ratio >= distance_ratio) AS n_distant
  FROM scored GROUP BY model_id
)
SELECT model_id, 'small_cluster' AS check_name, n_points, n_small AS n_outliers,
       n_small > 0 AS found
FROM counts
UNION ALL
SELECT model_id, 'distant', n_points, n_distant, n_distant > 0 FROM counts
"""

CHECK_OVERLAP = SCORED_POINTS + """
, flags AS (
  SELECT model_id, is_small_cluster AS s, coalesce(dist_ratio >= distance_ratio, false) AS d
  FROM scored
)
SELECT model_id, count(*) AS n_points,
       count(*) FILTER (WHERE s AND NOT d) AS n_small_only,
       count(*) FILTER (WHERE d AND NOT s) AS n_distant_only,
       count(*) FILTER (WHERE s AND d) AS n_both,
       count(*) FILTER (WHERE NOT s AND NOT d) AS n_neither
FROM flags GROUP BY model_id
"""

MODEL_COST = SCORED_POINTS + """
, per_model AS (
  SELECT model_id, any_value(file_id) AS file_id, count(*) AS n_points,
         count(DISTINCT cluster_id) AS n_used, sum(sq_dist) AS total_sq_dist
  FROM assigned GROUP BY model_id
), n_centre AS (
  SELECT model_id, count(*) AS n_centres FROM centre GROUP BY model_id
)
SELECT p.model_id, p.file_id, p.n_points, coalesce(c.n_centres, 0) AS n_centres,
       coalesce(c.n_centres, 0) - p.n_used AS n_empty, p.total_sq_dist,
       p.total_sq_dist / p.n_points AS mean_sq_dist
FROM per_model p LEFT JOIN n_centre c USING (model_id)
"""

MODEL_BOUNDS_DRIFT = SCORED_POINTS + """
SELECT model_id, any_value(file_id) AS file_id, count(*) AS n_points,
       count(*) FILTER (WHERE u < 0 OR u > 1 OR v < 0 OR v > 1) AS n_outside,
       count(*) FILTER (WHERE u < 0 OR u > 1 OR v < 0 OR v > 1) / count(*) AS frac_outside,
       min(x) AS x_min, max(x) AS x_max, min(y) AS y_min, max(y) AS y_max
FROM scaled GROUP BY model_id
"""

CENTRES_IN_ORIGINAL_UNITS = SCORED_POINTS + """
SELECT c.model_id, c.cluster_id, m.x_lo + c.cx * (m.x_hi - m.x_lo) AS x,
       m.y_lo + c.cy * (m.y_hi - m.y_lo) AS y, coalesce(s.n_points, 0) AS n_points,
       s.mean_sq_dist, coalesce(p.size_rank > p.cut_rank, false) AS is_small_cluster
FROM centre c JOIN models m USING (model_id)
LEFT JOIN spread s USING (model_id, cluster_id)
LEFT JOIN profile p USING (model_id, cluster_id)
"""

VALIDATE_MODELS = SCORED_POINTS + """
, per_model AS (
  SELECT model_id, count(*) AS n_centres,
         count(*) FILTER (WHERE EXISTS (
             SELECT 1 FROM centre o WHERE o.model_id = c.model_id AND o.cx = c.cx AND o.cy = c.cy
                                      AND o.cluster_id < c.cluster_id)) AS n_coinciding
  FROM centre c GROUP BY model_id
), lined AS (
  SELECT DISTINCT file_id FROM point_lines
)
SELECT m.model_id, m.file_id, m.k, coalesce(p.n_centres, 0) AS n_centres,
       coalesce(p.n_centres, 0) = m.k AS k_matches, coalesce(p.n_coinciding, 0) AS n_coinciding,
       m.x_hi = m.x_lo AS constant_x, m.y_hi = m.y_lo AS constant_y,
       m.x_hi < m.x_lo OR m.y_hi < m.y_lo AS inverted, l.file_id IS NOT NULL AS has_lines,
       coalesce(p.n_centres, 0) > 0 AND NOT (m.x_hi < m.x_lo OR m.y_hi < m.y_lo)
           AND l.file_id IS NOT NULL AS usable
FROM models m LEFT JOIN per_model p USING (model_id) LEFT JOIN lined l USING (file_id)
"""

LATEST_MODEL_PER_FILE = """
SELECT file_id, model_id, fitted_at, k, gap_ratio, distance_ratio, n_models
FROM (
  SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY fitted_at DESC, model_id DESC) AS rn,
         count(*) OVER (PARTITION BY file_id) AS n_models
  FROM models
) WHERE rn = 1
"""

# The latest model of each file: greatest fitted_at, then greatest model_id.
LATEST_MODEL_IDS = """
, latest AS (
  SELECT model_id FROM (
    SELECT model_id, row_number() OVER (PARTITION BY file_id
                                        ORDER BY fitted_at DESC, model_id DESC) AS rn
    FROM models
  ) WHERE rn = 1
)
"""

OUTLIER_RATE_BY_SOURCE = SCORED_POINTS + LATEST_MODEL_IDS + """
, flagged AS (
  SELECT s.file_id, f.source, CAST(date_trunc('month', p.observed_at) AS DATE) AS obs_month,
         s.is_small_cluster, coalesce(s.dist_ratio >= s.distance_ratio, false) AS is_distant
  FROM scored s
  JOIN latest l USING (model_id)
  JOIN pts p USING (file_id, line_no)
  LEFT JOIN point_files f USING (file_id)
)
SELECT source, obs_month, count(DISTINCT file_id) AS n_files, count(*) AS n_points,
       count(*) FILTER (WHERE is_small_cluster) AS n_small,
       count(*) FILTER (WHERE is_distant) AS n_distant,
       count(*) FILTER (WHERE is_small_cluster OR is_distant) AS n_outliers,
       count(*) FILTER (WHERE is_small_cluster OR is_distant) / count(*) AS outlier_rate
FROM flagged GROUP BY source, obs_month
"""

MODEL_FLAG_AGREEMENT = SCORED_POINTS + """
, pairs AS (
  SELECT file_id, model_a, model_b FROM (
    SELECT file_id, model_id AS model_b,
           lag(model_id) OVER (PARTITION BY file_id ORDER BY fitted_at, model_id) AS model_a
    FROM models
  ) WHERE model_a IS NOT NULL
), flags AS (
  SELECT model_id, line_no,
         is_small_cluster OR coalesce(dist_ratio >= distance_ratio, false) AS flag
  FROM scored
), both_scored AS (
  SELECT p.file_id, p.model_a, p.model_b, a.flag AS fa, b.flag AS fb
  FROM pairs p
  JOIN flags a ON a.model_id = p.model_a
  JOIN flags b ON b.model_id = p.model_b AND b.line_no = a.line_no
), counts AS (
  SELECT p.file_id, p.model_a, p.model_b, count(s.fa) AS n_points,
         count(*) FILTER (WHERE s.fa AND s.fb) AS n_both,
         count(*) FILTER (WHERE s.fa AND NOT s.fb) AS n_only_a,
         count(*) FILTER (WHERE NOT s.fa AND s.fb) AS n_only_b
  FROM pairs p LEFT JOIN both_scored s USING (file_id, model_a, model_b)
  GROUP BY p.file_id, p.model_a, p.model_b
)
SELECT file_id, model_a, model_b, n_points, n_both, n_only_a, n_only_b,
       CASE WHEN n_both + n_only_a + n_only_b > 0
            THEN n_both / (n_both + n_only_a + n_only_b) END AS jaccard
FROM counts
"""

FILES_NEEDING_REFIT = PARSED_CURRENT_LINES + LATEST_MODEL_IDS + """
, latest_model AS (
  SELECT m.file_id, m.model_id, m.fitted_at FROM models m JOIN latest USING (model_id)
), per_file AS (
  SELECT p.file_id, any_value(l.model_id) AS model_id, any_value(l.fitted_at) AS fitted_at,
         count(*) AS n_lines, count(*) FILTER (WHERE p.reason = 'ok') AS n_points,
         count(*) FILTER (WHERE l.fitted_at IS NULL OR p.loaded_at > l.fitted_at) AS n_changed,
         max(p.loaded_at) AS last_loaded_at
  FROM pts p LEFT JOIN latest_model l USING (file_id)
  GROUP BY p.file_id
)
SELECT file_id, model_id, fitted_at, n_lines, n_points, n_changed, last_loaded_at,
       model_id IS NULL OR n_changed > 0 AS needs_refit
FROM per_file
"""

THRESHOLD_SWEEP = SCORED_POINTS + """
, gap_values AS (
  SELECT unnest([2.0, 3.0, 4.0, 5.0, 6.0, 8.0, 10.0]) AS threshold
), distance_values AS (
  SELECT unnest([4.0, 5.5, 6.0, 8.0, 10.0, 12.0]) AS threshold
), cuts AS (
  SELECT r.model_id, g.threshold,
         min(CASE WHEN CAST(r.n_points AS DOUBLE) / r.next_size >= g.threshold
                  THEN r.size_rank END) AS cut_rank
  FROM ranked r, gap_values g GROUP BY r.model_id, g.threshold
), small AS (
  SELECT c.model_id, 'small_cluster' AS check_name, c.threshold,
         CAST(coalesce(sum(r.n_points) FILTER (WHERE r.size_rank > c.cut_rank), 0) AS BIGINT)
             AS n_flagged,
         count(*) FILTER (WHERE r.size_rank > c.cut_rank) AS n_clusters_flagged
  FROM cuts c JOIN ranked r USING (model_id) GROUP BY c.model_id, c.threshold
), scored_models AS (
  SELECT DISTINCT model_id FROM scored
), distant AS (
  SELECT m.model_id, 'distant' AS check_name, d.threshold, count(s.line_no) AS n_flagged,
         count(DISTINCT s.cluster_id) AS n_clusters_flagged
  FROM scored_models m CROSS JOIN distance_values d
  LEFT JOIN scored s ON s.model_id = m.model_id AND s.dist_ratio >= d.threshold
  GROUP BY m.model_id, d.threshold
)
SELECT * FROM small UNION ALL SELECT * FROM distant
"""

# Fixed-point sums as doubles: exact for the test sizes, and points far
# outside a model's bounds are whole numbers at that scale anyway.
KMEANS_UPDATE_STEP = SCORED_POINTS + """
, moved AS (
  SELECT c.model_id, c.cluster_id, c.cx, c.cy, count(a.line_no) AS n_points,
         sum(floor(a.u * 1073741824)) AS su,
         sum(floor(a.v * 1073741824)) AS sv
  FROM centre c LEFT JOIN assigned a USING (model_id, cluster_id)
  GROUP BY c.model_id, c.cluster_id, c.cx, c.cy
), means AS (
  SELECT model_id, cluster_id, cx, cy, n_points,
         CASE WHEN n_points = 0 THEN cx ELSE su / n_points / 1073741824 END AS new_cx,
         CASE WHEN n_points = 0 THEN cy ELSE sv / n_points / 1073741824 END AS new_cy
  FROM moved
)
SELECT model_id, cluster_id, n_points, new_cx, new_cy,
       sqrt((new_cx - cx) * (new_cx - cx) + (new_cy - cy) * (new_cy - cy)) AS moved
FROM means
"""

OUTLIER_DENSITY_GRID = SCORED_POINTS + """
SELECT model_id,
       CASE WHEN is_small_cluster OR coalesce(dist_ratio >= distance_ratio, false)
            THEN 'outlier' ELSE 'inlier' END AS label,
       least(CAST(floor(20 * u) AS INTEGER), 19) AS ix,
       least(CAST(floor(20 * v) AS INTEGER), 19) AS iy,
       count(*) AS n_points
FROM scored WHERE u BETWEEN 0 AND 1 AND v BETWEEN 0 AND 1
GROUP BY ALL
"""
