"""DuckDB reference queries for the trial log jobs."""

_TRIALS_CTE = """trials AS (
    SELECT DISTINCT trial_id, search_id, finished_at, coalesce(max_iter, 10) AS max_iter,
           exp(log_reg) AS reg_param, exp(log_elastic_net) AS elastic_net_param,
           CASE WHEN trial_status = 'ok' AND isfinite(loss) THEN loss END AS loss
    FROM tuning_trials
)"""

TRIAL_HISTORY = f"""
WITH {_TRIALS_CTE}
SELECT trial_id, search_id, (row_number() OVER course)::INT AS trial_no, max_iter, reg_param,
       elastic_net_param, -loss AS auc, min(loss) OVER course AS best_loss
FROM trials
WINDOW course AS (PARTITION BY search_id ORDER BY finished_at, trial_id)
"""

BEST_TRIAL = f"""
WITH {_TRIALS_CTE}, best AS (
    SELECT * FROM trials WHERE loss IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY search_id ORDER BY loss, trial_id) = 1
)
SELECT search_id, n_trials, n_successful, trial_id, loss, max_iter, reg_param, elastic_net_param
FROM (
    SELECT search_id, count(*) AS n_trials, count(loss) AS n_successful
    FROM trials GROUP BY search_id
) LEFT JOIN best USING (search_id)
"""
