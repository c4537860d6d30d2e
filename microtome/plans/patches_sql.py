"""DuckDB reference query for the patch coverage job, which needs no pixel values."""

from microtome.plans.inputs_sql import FILES_CTE, POINTS_CTE, VALID_TILES_CTE

PATCH_COVERAGE = f"""
WITH {POINTS_CTE}, {FILES_CTE}, {VALID_TILES_CTE}, centers AS (
    SELECT DISTINCT pid, x_center, y_center FROM training SEMI JOIN files USING (pid)
), shared AS (
    SELECT centers.*, CASE WHEN tx IS NULL THEN 0 ELSE
        greatest(0, least(x_center + 150, 64 * tx + 64) - greatest(x_center - 149, 64 * tx))
        * greatest(0, least(y_center + 150, 64 * ty + 64) - greatest(y_center - 149, 64 * ty))
        END AS n_pixels
    FROM centers LEFT JOIN sound USING (pid)
)
SELECT pid, x_center, y_center, (count(*) FILTER (n_pixels > 0))::INT AS n_tiles,
       sum(n_pixels)::INT AS n_covered,
       CASE sum(n_pixels) WHEN 89401 THEN 'full' WHEN 0 THEN 'none' ELSE 'partial' END AS coverage
FROM shared GROUP BY pid, x_center, y_center
"""
