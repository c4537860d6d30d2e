"""DuckDB reference queries for the scoring jobs that need no pixel data."""

from microtome.plans.inputs_sql import FILES_CTE, GRIDS_CTE, MARGINS_CTE

SCORING_GRID = f"""
WITH {GRIDS_CTE}
SELECT segment_id, i, j, pid, x_center, y_center, i || '_' || j AS i_j FROM grid
"""

GRID_SHAPE = f"""
WITH {GRIDS_CTE}, {FILES_CTE}
SELECT segment_id, CASE
    WHEN pid IS NULL OR list_count([x_min, x_max, y_min, y_max]) < 4 THEN 'incomplete'
    WHEN shapes.n_x IS NULL THEN 'empty'
    WHEN pid NOT IN (SELECT pid FROM files) THEN 'no_slide'
    ELSE 'ready' END AS status,
    coalesce(shapes.n_x, 0) AS n_x, coalesce(shapes.n_y, 0) AS n_y,
    coalesce(shapes.n_x::BIGINT * shapes.n_y, 0) AS n_cells
FROM scoring_segments
LEFT JOIN (SELECT segment_id, n_x, n_y FROM segments) AS shapes USING (segment_id)
"""

STORED_FEATURE_SCORING = f"""
WITH {MARGINS_CTE}
SELECT vector_id, pid, x_center, y_center, (1 / (1 + exp(-margin)))::FLOAT AS p,
       (margin > 0)::INT AS prediction
FROM margins WHERE model_name = 'archive_lr'
"""
