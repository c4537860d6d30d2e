"""DuckDB reference queries for the slide listing and tile table jobs."""

from microtome.plans.inputs_sql import FILES_CTE, POINTS_CTE, VALID_TILES_CTE

SLIDE_MANIFEST = f"""
WITH {FILES_CTE}
SELECT pid, file_path, size_bytes, modified_at, count(*) OVER (PARTITION BY pid) AS n_files
FROM files
QUALIFY row_number() OVER (PARTITION BY pid ORDER BY modified_at DESC, file_path) = 1
"""

SLIDE_SIZE_DISTRIBUTION = f"""
WITH {FILES_CTE}
SELECT size_bytes // 250000000 * 250000000 AS bin_start, count(*) AS n_files,
       sum(size_bytes)::BIGINT AS total_bytes,
       min(size_bytes) AS min_bytes, max(size_bytes) AS max_bytes,
       count(*) / (SELECT count(*) FROM files) AS share
FROM files GROUP BY bin_start
"""

SLIDE_RECONCILIATION = f"""
WITH {POINTS_CTE}, {FILES_CTE}, {VALID_TILES_CTE}, counted AS (
    SELECT pid,
           (SELECT count(*) FROM training WHERE pid = slide.pid AND label = 0) AS n_normal,
           (SELECT count(*) FROM training WHERE pid = slide.pid AND label = 1) AS n_tumor,
           (SELECT count(*) FROM files WHERE pid = slide.pid) AS n_files,
           (SELECT count(*) FROM sound WHERE pid = slide.pid) AS n_tiles
    FROM (
        SELECT pid FROM training UNION SELECT pid FROM files UNION SELECT pid FROM slide_tiles
    ) AS slide
)
SELECT *, CASE WHEN n_files = 0 THEN 'no_file' WHEN n_tiles = 0 THEN 'no_pixels'
               WHEN n_normal + n_tumor = 0 THEN 'no_points' ELSE 'ready' END AS status
FROM counted
"""

TILE_INTEGRITY_REPORT = f"""
WITH {VALID_TILES_CTE}, holes AS (
    SELECT pid, tx + 1, ty FROM sound INTERSECT SELECT pid, tx - 1, ty FROM sound
    INTERSECT SELECT pid, tx, ty + 1 FROM sound INTERSECT SELECT pid, tx, ty - 1 FROM sound
    EXCEPT SELECT * FROM sound
), stored AS (
    SELECT pid, count(*) AS n_rows, count(DISTINCT (tx, ty)) AS n_tiles
    FROM slide_tiles GROUP BY pid
)
SELECT stored.pid, n_rows, count(tx) AS n_sound, n_tiles - count(tx) AS n_damaged,
       n_rows - n_tiles AS n_repeats,
       (SELECT count(*) FROM holes WHERE pid = stored.pid) AS n_holes,
       64 * min(tx) AS x_min, 64 * max(tx) + 64 AS x_max,
       64 * min(ty) AS y_min, 64 * max(ty) + 64 AS y_max
FROM stored LEFT JOIN sound ON stored.pid = sound.pid
GROUP BY stored.pid, n_rows, n_tiles
"""

SLIDE_SUBSET_EXPORT = """
SELECT DISTINCT pid, tx, ty, sha256(rgba) AS rgba_sha256
FROM slide_tiles SEMI JOIN view_requests USING (pid)
WHERE octet_length(rgba) = 16384
"""
