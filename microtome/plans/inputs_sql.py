"""Common table expressions (CTEs) shared by the jobs' DuckDB reference queries."""

POINTS_CTE = """points AS (
    SELECT line_id, list_name, delivered_at,
           lower(split_part(line_text, ',', 1)) AS pid,
           TRY_CAST(trim(split_part(line_text, ',', 2)) AS INT) AS x_center,
           TRY_CAST(trim(split_part(line_text, ',', 3)) AS INT) AS y_center,
           starts_with(list_name, 'tumor')::INT AS label
    FROM coord_lines
    WHERE regexp_full_match(list_name, '(normal|tumor)_(train|valid)[.]txt')
      AND regexp_full_match(line_text, '[^,]+(, *[+-]?[0-9]{1,9} *){2}')
), training AS (
    SELECT * FROM points WHERE ends_with(list_name, '_train.txt')
)"""

FILES_CTE = """files AS (
    SELECT *, left(lower(file_name), -4) AS pid
    FROM slide_files WHERE ends_with(lower(file_name), '.tif')
)"""

VALID_TILES_CTE = """sound AS (
    SELECT DISTINCT pid, tx, ty FROM slide_tiles WHERE octet_length(rgba) = 16384
)"""

GRIDS_CTE = """segments AS (
    SELECT *, ((x_max::BIGINT - x_min + 298) // 299)::INT AS n_x,
              ((y_max::BIGINT - y_min + 298) // 299)::INT AS n_y
    FROM scoring_segments WHERE pid IS NOT NULL AND x_min < x_max AND y_min < y_max
), grid AS (
    SELECT segment_id, i::INT AS i, j::INT AS j, pid, n_x, n_y,
           (x_min + 299 * i)::INT AS x_center, (y_min + 299 * j)::INT AS y_center
    FROM (SELECT *, unnest(range(n_y)) AS j FROM (SELECT *, unnest(range(n_x)) AS i FROM segments))
)"""

SCORES_CTE = """logged AS (
    SELECT *, coalesce(i IS NOT NULL AND p BETWEEN 0 AND 1, false) AS usable
    FROM (
        SELECT DISTINCT *,
               TRY_CAST(regexp_extract(i_j, '^([0-9]{1,9})_[0-9]{1,9}$', 1) AS INT) AS i,
               TRY_CAST(regexp_extract(i_j, '^[0-9]{1,9}_([0-9]{1,9})$', 1) AS INT) AS j
        FROM cell_scores
    )
), scores AS (
    SELECT * FROM logged WHERE usable
    QUALIFY row_number() OVER (
        PARTITION BY segment_id, i, j ORDER BY scored_at DESC, score_id DESC
    ) = 1
)"""

VECTORS_CTE = """vectors AS (
    SELECT * FROM patch_vectors
    WHERE len(features) = 64 AND len([v FOR v IN features IF isfinite(v)]) = 64
), examples AS (
    SELECT * FROM vectors WHERE label IN (0, 1)
)"""

MARGINS_CTE = f"""{VECTORS_CTE}, models AS (
    SELECT * FROM stored_models WHERE len(coefficients) = 64
), margins AS (
    SELECT model_name, vector_id, pid, x_center, y_center, label,
           intercept + list_sum([coefficients[k] * features[k] FOR k IN range(1, 65)]) AS margin
    FROM vectors JOIN models ON len(features) = len(coefficients)
), judged AS (
    SELECT * FROM margins WHERE label IN (0, 1)
)"""
