"""DuckDB reference queries for the heatmap jobs on logged scores."""

from microtome.plans.inputs_sql import GRIDS_CTE, POINTS_CTE, SCORES_CTE

_CELLS_CTE = f"""{GRIDS_CTE}, {SCORES_CTE}, cells AS (
    SELECT grid.*, coalesce(p, 0) AS z, p IS NOT NULL AS scored,
           scores.x_center AS x_logged, scores.y_center AS y_logged
    FROM grid LEFT JOIN scores USING (segment_id, i, j)
), ranges AS (
    SELECT segment_id, n_x, n_y, count(x_logged) AS n_scored,
           min(x_logged) AS x_low, max(x_logged) AS x_high,
           min(y_logged) AS y_low, max(y_logged) AS y_high,
           max(z::DOUBLE) FILTER (i < n_x - 1 AND j < n_y - 1) AS z_max
    FROM cells GROUP BY segment_id, n_x, n_y HAVING bool_or(scored)
)"""

HEATMAP_DENSE = f"WITH {_CELLS_CTE} SELECT segment_id, i, j, x_center, y_center, z, scored FROM cells"

HEATMAP_MATRIX = f"""
WITH {_CELLS_CTE}
SELECT segment_id, i, list(z ORDER BY j) AS z
FROM cells SEMI JOIN ranges USING (segment_id)
WHERE i < n_x - 1 AND j < n_y - 1 GROUP BY segment_id, i
"""

HEATMAP_RANGE = f"""
WITH {_CELLS_CTE}
SELECT segment_id, n_scored, x_low, x_high, y_low, y_high, -z_max AS z_min, z_max FROM ranges
"""

HEATMAP_AXES = f"""
WITH {_CELLS_CTE}, axes AS (
    SELECT segment_id, 'x' AS axis, x_low::DOUBLE AS low, x_high AS high, n_x AS n FROM ranges
    UNION ALL SELECT segment_id, 'y', y_low, y_high, n_y FROM ranges
)
SELECT segment_id, axis, tick::INT AS tick,
       if(n = 1, low, low + tick * (high - low) / (n - 1)) AS coordinate
FROM (SELECT *, unnest(range(n)) AS tick FROM axes)
"""

HEATMAP_SMOOTHING = f"""
WITH RECURSIVE {SCORES_CTE}, sides AS (
    SELECT segment_id, i, j, p,
           i + unnest([-1, 1, 0, 0]) AS next_i, j + unnest([0, 0, -1, 1]) AS next_j
    FROM scores
), smoothed AS (
    SELECT 0 AS pass, segment_id, i, j, p, p::DOUBLE AS z FROM scores
    UNION ALL
    SELECT own.pass + 1, own.segment_id, own.i, own.j, own.p,
           coalesce((own.p + avg(other.z)) / 2, own.p)
    FROM smoothed AS own JOIN sides USING (segment_id, i, j)
    LEFT JOIN smoothed AS other
        ON other.segment_id = own.segment_id AND other.i = next_i AND other.j = next_j
    WHERE own.pass < 5 GROUP BY own.pass, own.segment_id, own.i, own.j, own.p
)
SELECT segment_id, i, j, p, z FROM smoothed WHERE pass = 5
"""

HEATMAP_HOTSPOTS = f"""
WITH {SCORES_CTE}
SELECT pid, (row_number() OVER (PARTITION BY pid ORDER BY p DESC, segment_id, i, j))::INT AS place,
       segment_id, i, j, x_center, y_center, p
FROM scores QUALIFY place <= 10
"""

SLIDE_SCORE_SUMMARY = f"""
WITH {SCORES_CTE}
SELECT pid, count(DISTINCT segment_id) AS n_segments, count(*) AS n_cells,
       count(*) FILTER (p > 0.5) AS n_positive, avg((p > 0.5)::INT) AS positive_share,
       avg(p) AS p_mean, list(p ORDER BY p)[(count(*) + 1) // 2]::DOUBLE AS p_median,
       max(p)::DOUBLE AS p_max
FROM scores GROUP BY pid
"""

SLIDE_SCORE_MOSAIC = f"""
WITH {SCORES_CTE}
SELECT pid, zoom_level,
       floor(x_center / (299 << zoom_level))::INT AS gx,
       floor(y_center / (299 << zoom_level))::INT AS gy,
       count(*) AS n_scores, count(DISTINCT segment_id) AS n_segments,
       avg(p) AS p_mean, max(p)::DOUBLE AS p_max
FROM (SELECT *, unnest([0, 1, 2, 3]) AS zoom_level FROM scores) GROUP BY ALL
"""

HEATMAP_VS_ANNOTATIONS = f"""
WITH {POINTS_CTE}, {SCORES_CTE}, valued AS (
    SELECT pid, label, (
        SELECT max(p) FROM scores
        WHERE pid = points.pid AND floor(x_center / 299) = floor(points.x_center / 299)
          AND floor(y_center / 299) = floor(points.y_center / 299)
    ) AS p
    FROM points
)
SELECT pid, label, count(*) AS n_points, count(p) AS n_covered,
       count(*) FILTER (p > 0.5) AS n_flagged, avg(p) AS value_mean
FROM valued GROUP BY pid, label
"""
