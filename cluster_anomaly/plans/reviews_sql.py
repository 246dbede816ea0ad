"""Reference SQL (DuckDB dialect) for the review jobs in :mod:`.reviews`.

Each constant is a standalone query over tables registered as views under
their own names. A verdict is usable after trimming characters of code 32
or less at both ends and lower-casing, when it then reads ``outlier``,
``inlier`` or ``unsure``; the latest review is the one with the greatest
``reviewed_at``, then the greatest ``review_id``.
"""

from .lines_sql import PARSED_CURRENT_LINES
from .models_sql import LATEST_MODEL_IDS, SCORED_POINTS

# Usable reviews and the latest usable verdict of every reviewed line, as
# named subqueries of a WITH list.
_VERDICT_CTES = r"""
usable AS (
  SELECT review_id, file_id, line_no, reviewer, reviewed_at,
         lower(regexp_replace(verdict, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS verdict
  FROM point_reviews
), counted AS (
  SELECT * FROM usable WHERE verdict IN ('outlier', 'inlier', 'unsure')
), ordered AS (
  SELECT *, row_number() OVER (PARTITION BY file_id, line_no
                               ORDER BY reviewed_at DESC NULLS LAST, review_id DESC) AS rn
  FROM counted
), verdicts AS (
  SELECT file_id, line_no,
         any_value(verdict) FILTER (WHERE rn = 1) AS verdict,
         count(*) AS n_reviews, count(DISTINCT reviewer) AS n_reviewers,
         bool_or(verdict = 'outlier') AND bool_or(verdict = 'inlier') AS conflicting
  FROM ordered GROUP BY file_id, line_no
)
"""

REVIEW_LATEST_VERDICTS = PARSED_CURRENT_LINES + "," + _VERDICT_CTES + """
SELECT v.file_id, v.line_no, v.verdict, v.n_reviews, v.n_reviewers, v.conflicting,
       coalesce(p.reason = 'ok', false) AS has_point
FROM verdicts v LEFT JOIN pts p USING (file_id, line_no)
"""

DETECTOR_VS_REVIEWS = SCORED_POINTS + "," + _VERDICT_CTES + """
, flagged AS (
  SELECT s.model_id, is_small_cluster OR coalesce(dist_ratio >= distance_ratio, false) AS flag,
         v.verdict = 'outlier' AS label
  FROM scored s JOIN verdicts v USING (file_id, line_no)
  WHERE v.verdict IN ('outlier', 'inlier')
), counts AS (
  SELECT model_id,
         count(*) FILTER (WHERE label AND flag) AS tp,
         count(*) FILTER (WHERE NOT label AND flag) AS fp,
         count(*) FILTER (WHERE label AND NOT flag) AS fn,
         count(*) FILTER (WHERE NOT label AND NOT flag) AS tn
  FROM flagged GROUP BY model_id
)
SELECT model_id, tp, fp, fn, tn,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision_val,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall_val
FROM counts
"""

REVIEWER_AGREEMENT = "WITH" + _VERDICT_CTES + """
, decisive AS (
  SELECT *, row_number() OVER (PARTITION BY reviewer, file_id, line_no
                               ORDER BY reviewed_at DESC NULLS LAST, review_id DESC) AS rk
  FROM counted WHERE verdict IN ('outlier', 'inlier')
), own AS (
  SELECT reviewer, file_id, line_no, verdict FROM decisive WHERE rk = 1
), pairs AS (
  SELECT a.reviewer, count(*) AS n_pairs, count(*) FILTER (WHERE a.verdict = b.verdict) AS n_agree
  FROM own a JOIN own b
    ON a.file_id = b.file_id AND a.line_no = b.line_no AND a.reviewer <> b.reviewer
  GROUP BY a.reviewer
), per_reviewer AS (
  SELECT reviewer, count(*) AS n_lines FROM own GROUP BY reviewer
)
SELECT r.reviewer, r.n_lines, coalesce(p.n_pairs, 0) AS n_pairs,
       coalesce(p.n_agree, 0) AS n_agree,
       CASE WHEN coalesce(p.n_pairs, 0) > 0 THEN p.n_agree / p.n_pairs END AS agree_rate
FROM per_reviewer r LEFT JOIN pairs p USING (reviewer)
"""

REVIEW_QUEUE_TOP_K = SCORED_POINTS + LATEST_MODEL_IDS + "," + _VERDICT_CTES + """
, candidates AS (
  SELECT s.file_id, s.line_no, s.model_id, s.x, s.y, s.is_small_cluster, s.dist_ratio,
         row_number() OVER (PARTITION BY s.file_id
                            ORDER BY s.is_small_cluster DESC, s.dist_ratio DESC NULLS LAST,
                                     s.line_no) AS queue_rank
  FROM scored s JOIN latest USING (model_id)
  WHERE (s.is_small_cluster OR coalesce(s.dist_ratio >= s.distance_ratio, false))
    AND NOT EXISTS (SELECT 1 FROM counted c
                    WHERE c.file_id = s.file_id AND c.line_no = s.line_no)
)
SELECT file_id, CAST(queue_rank AS INTEGER) AS queue_rank, line_no, model_id, x, y,
       is_small_cluster, dist_ratio
FROM candidates WHERE queue_rank <= 20
"""

# Every labelled point rescored with each tried threshold pair; per source
# the pair with the best F1, ties to the larger gap and then distance ratio.
LEARN_THRESHOLDS_FROM_REVIEWS = SCORED_POINTS + "," + _VERDICT_CTES + """
, gap_values AS (
  SELECT unnest([2.0, 3.0, 4.0, 5.0, 6.0, 8.0, 10.0]) AS g
), distance_values AS (
  SELECT unnest([4.0, 5.5, 6.0, 8.0, 10.0, 12.0]) AS d
), cuts AS (
  SELECT r.model_id, gv.g,
         min(CASE WHEN CAST(r.n_points AS DOUBLE) / r.next_size >= gv.g THEN r.size_rank END)
             AS cut_rank
  FROM ranked r, gap_values gv GROUP BY r.model_id, gv.g
), labelled AS (
  SELECT s.model_id, s.cluster_id, s.dist_ratio, v.verdict = 'outlier' AS label, f.source
  FROM scored s
  JOIN verdicts v USING (file_id, line_no)
  LEFT JOIN point_files f USING (file_id)
  WHERE v.verdict IN ('outlier', 'inlier')
), tried AS (
  SELECT l.source, gv.g, dv.d, l.label,
         coalesce(r.size_rank > c.cut_rank, false) OR coalesce(l.dist_ratio >= dv.d, false)
             AS flag
  FROM labelled l
  JOIN ranked r ON r.model_id = l.model_id AND r.cluster_id = l.cluster_id
  CROSS JOIN gap_values gv
  CROSS JOIN distance_values dv
  JOIN cuts c ON c.model_id = l.model_id AND c.g = gv.g
), pair_counts AS (
  SELECT source, g, d, count(*) AS n_labelled,
         count(*) FILTER (WHERE label AND flag) AS tp,
         count(*) FILTER (WHERE NOT label AND flag) AS fp,
         count(*) FILTER (WHERE label AND NOT flag) AS fn
  FROM tried GROUP BY source, g, d
), pair_f1 AS (
  SELECT *, CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0.0 END AS f1,
         row_number() OVER (PARTITION BY source
                            ORDER BY CASE WHEN 2 * tp + fp + fn > 0
                                          THEN 2 * tp / (2 * tp + fp + fn) ELSE 0.0 END DESC,
                                     g DESC, d DESC) AS rn
  FROM pair_counts
)
SELECT source, g AS gap_ratio, d AS distance_ratio, f1, tp, fp, fn, n_labelled
FROM pair_f1 WHERE rn = 1
"""
