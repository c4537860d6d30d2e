"""DuckDB reference queries for the score log jobs that return exact results."""

from microtome.plans.inputs_sql import GRIDS_CTE, SCORES_CTE

SCORE_UPSERT = f"""
WITH {SCORES_CTE}
SELECT segment_id, i, j, score_id, pid, x_center, y_center, p FROM scores
"""

SCORING_RESUME_WORKLIST = f"""
WITH {GRIDS_CTE}, {SCORES_CTE}
SELECT segment_id, i, j, pid, x_center, y_center, EXISTS (
    SELECT 1 FROM logged WHERE segment_id = grid.segment_id AND i = grid.i AND j = grid.j
) AS attempted
FROM grid ANTI JOIN scores USING (segment_id, i, j)
"""

SCORE_AUDIT = f"""
WITH {GRIDS_CTE}, {SCORES_CTE}, counted AS (
    SELECT id,
           (SELECT count(*) FROM cell_scores WHERE segment_id = id) AS n_rows,
           (SELECT count(*) FROM logged WHERE segment_id = id) AS n_distinct,
           (SELECT count(*) FROM logged WHERE segment_id = id AND usable) AS n_usable,
           (SELECT count(*) FROM scores WHERE segment_id = id) AS n_current,
           (SELECT count(*) FROM grid WHERE segment_id = id) AS n_cells,
           (SELECT count(*) FROM grid JOIN scores USING (segment_id, i, j)
            WHERE segment_id = id) AS n_placed
    FROM (SELECT segment_id AS id FROM scoring_segments UNION SELECT segment_id FROM cell_scores)
)
SELECT id AS segment_id, CASE
    WHEN id NOT IN (SELECT segment_id FROM scoring_segments) THEN 'unknown'
    WHEN n_cells = 0 THEN 'invalid'
    WHEN n_cells = n_placed THEN 'complete'
    ELSE 'incomplete' END AS status,
    n_rows, n_rows - n_distinct AS n_repeats, n_distinct - n_usable AS n_unusable,
    n_usable - n_current AS n_superseded, n_placed, n_current - n_placed AS n_stray,
    n_cells - n_placed AS n_missing
FROM counted
"""
