"""DuckDB reference queries for the jobs that evaluate classifiers on stored vectors."""

from microtome.plans.inputs_sql import MARGINS_CTE

AUC_HARD = f"""
WITH {MARGINS_CTE}, counted AS (
    SELECT model_name,
           count(*) FILTER (label = 1 AND margin > 0) AS tp,
           count(*) FILTER (label = 0 AND margin > 0) AS fp,
           count(*) FILTER (label = 0 AND margin <= 0) AS tn,
           count(*) FILTER (label = 1 AND margin <= 0) AS fn
    FROM models LEFT JOIN judged USING (model_name) GROUP BY model_name
)
SELECT *, (tp / nullif(tp + fn, 0) + tn / nullif(tn + fp, 0)) / 2 AS auc, -auc AS loss FROM counted
"""

AUC_RANK = f"""
WITH {MARGINS_CTE}, ranked AS (
    SELECT model_name, label,
           rank() OVER (PARTITION BY model_name ORDER BY margin)
           + (count(*) OVER (PARTITION BY model_name, margin) - 1) / 2 AS mean_rank
    FROM judged
), summed AS (
    SELECT model_name, sum(mean_rank) FILTER (label = 1) AS rank_sum,
           count(*) FILTER (label = 1) AS n_positive, count(*) FILTER (label = 0) AS n_negative
    FROM models LEFT JOIN ranked USING (model_name) GROUP BY model_name
)
SELECT model_name, n_positive, n_negative,
       (rank_sum - n_positive * (n_positive + 1) / 2) / nullif(n_positive * n_negative, 0) AS auc
FROM summed
"""

ROC_CURVE = f"""
WITH {MARGINS_CTE}, steps AS (
    SELECT DISTINCT dense_rank() OVER falling AS step, margin AS threshold,
           (sum(label) OVER falling)::BIGINT AS tp, (sum(1 - label) OVER falling)::BIGINT AS fp
    FROM judged WHERE model_name = 'archive_lr'
    WINDOW falling AS (ORDER BY margin DESC)
)
SELECT *, tp / nullif(max(tp) OVER (), 0) AS tpr, fp / nullif(max(fp) OVER (), 0) AS fpr,
       tp / (tp + fp) AS ppv
FROM steps
"""

SLIDE_ERROR_REPORT = f"""
WITH {MARGINS_CTE}
SELECT pid, count(*) AS n_patches,
       count(*) FILTER (label = 1 AND margin <= 0) AS n_missed,
       count(*) FILTER (label = 0 AND margin > 0) AS n_false_alarms,
       avg(CASE WHEN m < -700 THEN -m ELSE ln(1 + exp(-m)) END) AS log_loss,
       first(vector_id ORDER BY m, vector_id) AS worst_vector_id
FROM (SELECT *, (2 * label - 1) * margin AS m FROM judged WHERE model_name = 'archive_lr')
GROUP BY pid
"""
