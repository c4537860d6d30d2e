"""DuckDB reference queries for the coordinate list jobs."""

from microtome.plans.inputs_sql import FILES_CTE, POINTS_CTE

ANNOTATION_INGEST = (
    f"WITH {POINTS_CTE} SELECT pid, x_center, y_center, label FROM training"
)

ANNOTATION_REJECTS = f"""
WITH {POINTS_CTE}
SELECT line_id, list_name, line_text, CASE
    WHEN NOT regexp_full_match(list_name, '(normal|tumor)_(train|valid)[.]txt') THEN 'unknown_list'
    WHEN line_text IS NULL OR regexp_full_match(line_text, ' *') THEN 'blank'
    WHEN len(string_split(line_text, ',')) != 3 THEN 'field_count'
    WHEN starts_with(line_text, ',') THEN 'no_slide'
    ELSE 'bad_coordinate' END AS reason
FROM coord_lines ANTI JOIN points USING (line_id)
"""

ANNOTATION_UPSERT = f"""
WITH {POINTS_CTE}
SELECT pid, x_center, y_center,
       last(label ORDER BY delivered_at, line_id) AS label,
       last(line_id ORDER BY delivered_at, line_id) AS line_id,
       count(*) AS n_lines, count(DISTINCT training.label) = 2 AS conflicting
FROM training GROUP BY pid, x_center, y_center
"""

COORD_LIST_HEADS = """
SELECT list_name, n_lines, strlen(content) AS n_bytes,
       lower(left(hex(encode(content)), 222)) AS head_hex
FROM (
    SELECT list_name, count(*) AS n_lines,
           string_agg(concat(line_text, chr(10)), '' ORDER BY line_id) AS content
    FROM coord_lines GROUP BY list_name
)
"""

PATCH_WORKLIST = f"""
WITH {POINTS_CTE}, {FILES_CTE}, newest AS (
    SELECT pid, first(file_path ORDER BY modified_at DESC, file_path) AS file_path
    FROM files GROUP BY pid
)
SELECT line_id, pid, file_path, x_center, y_center, label,
       x_center - 149 AS x_left, y_center - 149 AS y_top,
       x_center + 149 AS x_right, y_center + 149 AS y_bottom
FROM training JOIN newest USING (pid)
"""

PATCH_COUNTS = f"""
WITH {POINTS_CTE}, {FILES_CTE}
SELECT list_name, label, count(*) AS n_points,
       count(*) FILTER (listed) AS n_patches, count(*) FILTER (NOT listed) AS n_dropped,
       count(DISTINCT pid) FILTER (listed) AS n_slides
FROM (SELECT *, pid IN (SELECT pid FROM files) AS listed FROM points)
GROUP BY list_name, label
"""
