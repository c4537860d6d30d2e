"""DuckDB reference queries for the jobs on stored feature vectors."""

from microtome.plans.inputs_sql import VECTORS_CTE

EXPERIMENT_MERGE = f"""
WITH {VECTORS_CTE}
SELECT pid, x_center, y_center, vector_id, experiment, label, features,
       (count(DISTINCT experiment) OVER patch)::INT AS n_experiments
FROM examples
WINDOW patch AS (PARTITION BY pid, x_center, y_center)
QUALIFY row_number() OVER (patch ORDER BY stored_at DESC, vector_id DESC) = 1
"""

FEATURE_TABLE_VALIDATION = """
SELECT vector_id, experiment, len(features)::INT AS n_features, CASE
    WHEN features IS NULL THEN 'no_features'
    WHEN len(features) != 64 THEN 'wrong_length'
    WHEN len([v FOR v IN features IF isfinite(v)]) != 64 THEN 'bad_value'
    WHEN label IS NULL THEN 'no_label'
    WHEN label NOT IN (0, 1) THEN 'bad_label'
    ELSE 'ok' END AS verdict
FROM patch_vectors
"""

DATASET_SUMMARY = f"""
WITH {VECTORS_CTE}, counted AS (
    SELECT if(grouping(stored.experiment) = 1, 'all', 'experiment') AS scope,
           coalesce(stored.experiment, '') AS experiment,
           count(*) AS n_rows, count(examples.label) AS n_patches,
           count(*) FILTER (examples.label = 1) AS n_positive,
           count(DISTINCT examples.pid) AS n_slides
    FROM patch_vectors AS stored LEFT JOIN examples USING (vector_id)
    GROUP BY ROLLUP (stored.experiment)
)
SELECT *, floor(10 * n_positive / nullif(n_patches, 0) + 0.5) / 10 AS ratio FROM counted
"""

FEATURE_STATISTICS = f"""
WITH {VECTORS_CTE}
SELECT label, feature_no::INT AS feature_no, count(*) AS n, count(*) FILTER (v = 0) AS n_zero,
       avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min_value, max(v) AS max_value
FROM (SELECT label, unnest(range(64)) AS feature_no, unnest(features)::DOUBLE AS v FROM examples)
GROUP BY label, feature_no
"""
