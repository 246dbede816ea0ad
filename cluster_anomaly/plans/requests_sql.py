"""Reference SQL (DuckDB dialect) for resolving detection requests."""

from .lines_sql import PARSED_CURRENT_LINES
from .models_sql import SCORED_POINTS

# Every request with its settings resolved and its status, as named
# subqueries that follow the parsed lines.
_RESOLVED_CTES = """
, counts AS (
  SELECT file_id, count(*) AS n FROM pts WHERE reason = 'ok' GROUP BY file_id
), r AS (
  SELECT q.request_id, q.file_id, q.requested_at, coalesce(c.n, 0) AS n_points,
         CAST(coalesce(q.k, CASE WHEN coalesce(c.n, 0) < 10000 THEN 100
                                 WHEN coalesce(c.n, 0) < 50000 THEN 500
                                 ELSE least(500 + coalesce(c.n, 0) // 1000, 2000) END)
              AS INTEGER) AS k,
         CAST(coalesce(q.gap_ratio, 5) AS DOUBLE) AS gap_ratio,
         CAST(coalesce(q.distance_ratio, 8) AS DOUBLE) AS distance_ratio,
         CAST(coalesce(q.max_iter, 300) AS INTEGER) AS max_iter,
         CAST(coalesce(q.seed, 42) AS BIGINT) AS seed
  FROM detection_requests q LEFT JOIN counts c USING (file_id)
), v AS (
  SELECT *, (n_points = 0 OR k < 1 OR gap_ratio <= 1 OR distance_ratio <= 0 OR max_iter < 1)
         AS rejected
  FROM r
), resolved AS (
SELECT request_id, file_id, requested_at, n_points, k, gap_ratio, distance_ratio, max_iter, seed,
  CASE WHEN rejected THEN 'rejected'
       WHEN EXISTS (
         SELECT 1 FROM v e
         WHERE NOT e.rejected AND e.file_id = v.file_id AND e.k = v.k
           AND e.gap_ratio = v.gap_ratio AND e.distance_ratio = v.distance_ratio
           AND e.max_iter = v.max_iter AND e.seed = v.seed
           AND (e.requested_at < v.requested_at
                OR (e.requested_at = v.requested_at AND e.request_id < v.request_id)))
         THEN 'duplicate'
       ELSE 'ok' END AS status
FROM v
)
"""

RESOLVE_DETECTION_REQUESTS = PARSED_CURRENT_LINES + _RESOLVED_CTES + """
SELECT request_id, file_id, n_points, k, gap_ratio, distance_ratio, max_iter, seed, status
FROM resolved
"""

# Accepted requests scored by the latest model fitted no later than the
# request, with the request's thresholds in place of the model's.
SCORE_REQUESTS_AS_OF = SCORED_POINTS + _RESOLVED_CTES + """
, as_of AS (
  SELECT q.request_id, q.file_id, q.gap_ratio AS req_gap, q.distance_ratio AS req_dist,
         (SELECT m.model_id FROM models m
          WHERE m.file_id = q.file_id AND m.fitted_at <= q.requested_at
          ORDER BY m.fitted_at DESC, m.model_id DESC LIMIT 1) AS model_id
  FROM resolved q WHERE q.status = 'ok'
), req_cut AS (
  SELECT a.request_id,
         min(CASE WHEN CAST(rk.n_points AS DOUBLE) / rk.next_size >= a.req_gap
                  THEN rk.size_rank END) AS cut_rank
  FROM as_of a JOIN ranked rk ON rk.model_id = a.model_id
  GROUP BY a.request_id
), req_points AS (
  SELECT a.request_id,
         coalesce(rk.size_rank > c.cut_rank, false) AS s,
         coalesce(CASE WHEN sp.mean_sq_dist = 0 THEN NULL
                       ELSE x.sq_dist / sp.mean_sq_dist END >= a.req_dist, false) AS d
  FROM as_of a
  JOIN assigned x ON x.model_id = a.model_id
  JOIN spread sp ON sp.model_id = x.model_id AND sp.cluster_id = x.cluster_id
  JOIN ranked rk ON rk.model_id = x.model_id AND rk.cluster_id = x.cluster_id
  LEFT JOIN req_cut c ON c.request_id = a.request_id
)
SELECT a.request_id, a.file_id, a.model_id,
       CASE WHEN a.model_id IS NOT NULL THEN count(p.request_id) END AS n_points,
       CASE WHEN a.model_id IS NOT NULL THEN count(*) FILTER (WHERE p.s) END AS n_small,
       CASE WHEN a.model_id IS NOT NULL THEN count(*) FILTER (WHERE p.d) END AS n_distant,
       CASE WHEN a.model_id IS NOT NULL THEN count(*) FILTER (WHERE p.s OR p.d) END AS n_outliers
FROM as_of a LEFT JOIN req_points p USING (request_id)
GROUP BY a.request_id, a.file_id, a.model_id
"""
