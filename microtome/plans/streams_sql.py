"""DuckDB reference queries for the final output of streaming jobs that need no pixel values."""

from microtome.plans.inputs_sql import FILES_CTE, GRIDS_CTE, POINTS_CTE, SCORES_CTE

STREAM_ANNOTATION_INGEST = f"""
WITH {POINTS_CTE}
SELECT pid, label, count(*) AS n_points, min(delivered_at) AS first_at, max(delivered_at) AS last_at
FROM training GROUP BY pid, label
"""

STREAM_PATCH_READINESS = f"""
WITH {POINTS_CTE}, {FILES_CTE}
SELECT line_id, file_path, pid, x_center, y_center, label,
       greatest(delivered_at, modified_at) AS ready_at, modified_at > delivered_at AS waited
FROM training JOIN files USING (pid)
"""

STREAM_TILE_SESSIONS = """
WITH tiles AS (
    SELECT DISTINCT pid, tx, ty, exported_at, octet_length(rgba) IS DISTINCT FROM 16384 AS damaged
    FROM slide_tiles
), gaps AS (
    SELECT *, epoch_us(exported_at)
              - epoch_us(lag(exported_at) OVER (PARTITION BY pid ORDER BY exported_at)) AS gap
    FROM tiles
), numbered AS (
    SELECT *, count(*) FILTER (gap > 1800000000) OVER (PARTITION BY pid ORDER BY exported_at) AS run
    FROM gaps
)
SELECT pid, min(exported_at) AS started_at, max(exported_at) AS ended_at,
       count(*) AS n_tiles, count(*) FILTER (damaged) AS n_damaged
FROM numbered GROUP BY pid, run
"""

STREAM_HEATMAP_PROGRESS = f"""
WITH {GRIDS_CTE}, {SCORES_CTE}, firsts AS (
    SELECT segment_id, i, j, min(scored_at) AS first_at FROM logged WHERE usable GROUP BY ALL
)
SELECT segment_id, count(*) AS n_cells, count(p) AS n_scored,
       count(*) FILTER (p > 0.5) AS n_positive, max(p) AS p_max,
       CASE WHEN count(p) = count(*) THEN max(first_at) END AS completed_at
FROM grid LEFT JOIN scores USING (segment_id, i, j) LEFT JOIN firsts USING (segment_id, i, j)
GROUP BY segment_id HAVING count(p) > 0
"""

STREAM_SCORING_THROUGHPUT = f"""
WITH {SCORES_CTE}
SELECT pid, to_timestamp(floor(epoch(scored_at) / 3600) * 3600) AS hour_start,
       count(*) AS n_scores, count(*) FILTER (NOT usable) AS n_unusable,
       count(*) FILTER (usable AND p > 0.5) AS n_positive, avg(p) FILTER (usable) AS p_mean
FROM logged GROUP BY pid, hour_start
"""
