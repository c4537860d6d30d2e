"""Approximate jobs stay within their documented error bounds."""

import numpy as np
import pytest

from microtome.operators.evaluation import approximate_auc
from microtome.plans import evaluation, evaluation_sql, score_log
from tests.support.brute_force import area_under_roc
from tests.support.compare import assert_rows_equal
from tests.support.labs import at, add_row_ids, write_dataset


def test_approx_auc_is_within_tolerance(spark, lab):
    estimates = {
        row.model_name: row
        for row in evaluation.auc_approx(spark, lab.folder).collect()
    }
    exact_rows = lab.sql(evaluation_sql.AUC_RANK).to_pylist()
    assert len(estimates) == len(exact_rows)
    for expected in exact_rows:
        estimate = estimates[expected["model_name"]]
        assert estimate.n_examples == expected["n_positive"] + expected["n_negative"]
        assert estimate.auc == pytest.approx(expected["auc"], abs=0.001)
        if expected["model_name"].endswith("flat"):
            assert estimate.auc == expected["auc"]


def test_approx_auc_with_class_imbalance_heavy_ties_and_narrow_range(spark):
    scored_df = spark.range(300_000, numPartitions=6).selectExpr(
        "'m' AS model",
        "int(id < 700) AS label",
        "1e6 + IF(rand(1) < 0.33, 0, randn(2) + int(id < 700)) * 1e-6 AS margin",
    )
    scored_pdf = scored_df.toPandas()
    estimate = approximate_auc(scored_df, ["model"]).first().auc
    assert estimate == pytest.approx(
        area_under_roc(scored_pdf.margin, scored_pdf.label), abs=0.001
    )


def test_approx_percentiles_are_within_rank_error(spark, lab):
    score_rows = lab.rows(
        "SELECT pid, list(p) AS ps FROM cell_scores WHERE p BETWEEN 0 AND 1 GROUP BY pid"
    )
    scores = {row["pid"]: np.array(row["ps"]) for row in score_rows}
    rows = sorted(score_log.score_quantiles_approx(spark, lab.folder).collect())
    keys = [
        (pid, percentile)
        for pid in sorted(scores)
        for percentile in (5, 25, 50, 75, 95)
    ]
    assert [row[:2] for row in rows] == keys
    for pid, percentile, n, estimate in rows:
        assert n == len(scores[pid]) and estimate in scores[pid]
        assert (scores[pid] < estimate).mean() <= percentile / 100 + 0.01
        assert (scores[pid] <= estimate).mean() >= percentile / 100 - 0.01


def test_approx_distinct_patch_counts_are_within_tolerance(spark, lab, as_if_large):
    daily_patches = lab.rows(
        """SELECT scored_at::DATE AS day, list(concat_ws(',', x_center, y_center, pid)) AS patches
        FROM cell_scores WHERE p BETWEEN 0 AND 1 GROUP BY day ORDER BY day"""
    )
    rows = sorted(score_log.scored_patches_approx(spark, lab.folder).collect())
    seen = set()
    for row, expected in zip(rows, daily_patches, strict=True):
        seen |= set(expected["patches"])
        assert (row.scored_on, row.n_rows) == (
            expected["day"],
            len(expected["patches"]),
        )
        assert row.n_patches == pytest.approx(
            len(set(expected["patches"])), rel=0.05, abs=2
        )
        assert row.n_patches_to_date == pytest.approx(len(seen), rel=0.05, abs=2)


def test_incremental_load_of_new_day_and_late_scores_is_idempotent(spark, tmp_path):
    rows = add_row_ids(
        [(1, "a", x + day, 0, "0_0", 0.5, at(day)) for day in range(3) for x in (0, 1)]
    )
    initial_dir, incremental_dir, full_dir = (
        write_dataset(tmp_path / name, cell_scores=batch)
        for name, batch in (
            ("earlier", rows[1:4]),
            ("recent", rows[:1] + rows[4:]),
            ("whole", rows),
        )
    )
    score_log.scored_patches_approx(spark, initial_dir, tmp_path / "out")
    expected = score_log.scored_patches_approx(spark, full_dir)
    for _ in range(2):
        actual = score_log.scored_patches_approx(
            spark, incremental_dir, tmp_path / "out", "third day"
        )
        assert_rows_equal(actual, expected)
