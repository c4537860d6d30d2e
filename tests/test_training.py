"""Tests for splitting, tuning and fitting, based on objective values and held-out accuracy."""

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from microtome.operators import tuning
from microtome.operators.classifier import (
    Classifier,
    ElasticNetParams,
    load_classifier,
    fit,
)
from microtome.operators.features import as_vectors, examples
from microtome.plans import training
from microtome.sources.documents import Document
from microtome.sources.lab import read_input
from microtome.sources.table import Table
from tests.support.brute_force import area_under_roc
from tests.support.compare import assert_rows_equal, to_dict_rows
from tests.support.faults import Stopped, inject_failure
from tests.support.labs import at, add_row_ids, write_dataset


def load_features_and_labels(dataset):
    rows = dataset.rows("SELECT * FROM examples ORDER BY vector_id")
    return np.array([row["features"] for row in rows]), np.array(
        [row["label"] for row in rows]
    )


def hard_prediction_loss(x, y, model_row):
    predicted = model_row["intercept"] + x @ model_row["coefficients"] > 0
    return -(predicted[y == 1].mean() + 1 - predicted[y == 0].mean()) / 2


def write_vector_dataset(folder, labels_by_slide):
    rng = np.random.default_rng(0)
    rows = [
        ("study", pid, k, 0, label, (rng.random(64) + label).tolist(), at())
        for pid, labels in labels_by_slide.items()
        for k, label in enumerate(labels)
    ]
    return write_dataset(folder, patch_vectors=add_row_ids(rows))


def test_split_is_70_30_per_class_and_grouped_by_patch(spark, sample):
    rows = to_dict_rows(training.train_test_split(spark, sample.folder))
    assert len(rows) == len(load_features_and_labels(sample)[1])
    for labels in ({0}, {1}, {0, 1}):
        splits_by_patch = defaultdict(set)
        for row in rows:
            if row["label"] in labels:
                splits_by_patch[row["pid"], row["x_center"], row["y_center"]].add(
                    row["side"]
                )
        assert all(len(splits) == 1 for splits in splits_by_patch.values())
        train_fraction = np.mean(
            [splits == {"train"} for splits in splits_by_patch.values()]
        )
        assert abs(train_fraction - 0.7) < 2 / math.sqrt(len(splits_by_patch))


def test_split_is_independent_of_partitioning_and_other_rows(spark, odd):
    vectors_df = read_input(spark, odd.folder, "patch_vectors")
    split_by_id = dict(vectors_df.select("vector_id", tuning.assign_split()).collect())
    subset_df = (
        vectors_df.where("label = 1")
        .repartition(7)
        .select("vector_id", tuning.assign_split())
    )
    assert dict(subset_df.collect()).items() <= split_by_id.items()


def test_tuning_report_matches_fitted_models(spark, sample, tmp_path):
    result_df = training.classifier_tune_and_train(spark, sample.folder, tmp_path)
    final_fit, *trials = to_dict_rows(result_df.orderBy("trial_no"))
    x, y = load_features_and_labels(sample)
    split_rows = to_dict_rows(
        training.train_test_split(spark, sample.folder).orderBy("vector_id")
    )
    test_mask = np.array([row["side"] == "test" for row in split_rows])

    assert (
        len({(trial["reg_param"], trial["elastic_net_param"]) for trial in trials}) == 8
    )
    for trial in trials:
        assert -2 <= math.log(trial["reg_param"]) <= 0
        assert -3 <= math.log(trial["elastic_net_param"]) <= -1
        assert (trial["max_iter"], trial["n_examples"]) == (10, len(y))
        assert trial["n_fit"] == (~test_mask).sum()
        assert trial["loss"] == pytest.approx(
            hard_prediction_loss(x[test_mask], y[test_mask], trial)
        )
    best_trial = min(trials, key=lambda trial: trial["loss"])
    assert all(final_fit[name] == best_trial[name] for name in ElasticNetParams._fields)
    assert final_fit["n_fit"] == len(y)
    assert final_fit["loss"] == pytest.approx(hard_prediction_loss(x, y, final_fit))
    assert final_fit["loss"] < -0.78

    model_path = Document(spark, f"{tmp_path}/reports/model").read()["location"]
    assert Classifier.load(spark, model_path).coefficients == final_fit["coefficients"]
    example_stats = Document(spark, f"{tmp_path}/reports/examples").read()
    assert example_stats["positive_ratio"] == pytest.approx(y.mean())
    assert example_stats["n_left_out"] == len(
        sample.rows("SELECT 1 FROM patch_vectors")
    ) - len(y)


def test_resumed_search_skips_logged_trials(spark, odd, tmp_path, monkeypatch):
    labelled_df = as_vectors(examples(read_input(spark, odd.folder, "patch_vectors")))
    trial_log = Table(spark, tmp_path / "trials")
    with inject_failure(tuning, "fit", call=3), pytest.raises(Stopped):
        tuning.search(labelled_df, trial_log, n_trials=3, at_once=1)
    fit_calls = []
    monkeypatch.setattr(
        tuning, "fit", lambda *args: fit_calls.append(args[1]) or fit(*args)
    )
    best = tuning.search(labelled_df, trial_log, n_trials=3)
    assert len(fit_calls) == 1
    assert sorted(row.trial_no for row in trial_log.read().collect()) == [1, 2, 3]
    assert best == tuning.search(
        labelled_df, Table(spark, tmp_path / "fresh"), n_trials=3
    )


def test_model_selection_ignores_trials_from_other_datasets(
    spark, odd, sample, tmp_path
):
    for dataset in (odd, sample):
        rerun_df = training.classifier_tune_and_train(
            spark, dataset.folder, tmp_path, n_trials=2
        )
    assert_rows_equal(
        rerun_df, training.classifier_tune_and_train(spark, sample.folder, n_trials=2)
    )


def test_model_can_be_saved_in_spark_ml_format(spark, odd, tmp_path):
    terms_df = training.classifier_fit(
        spark, odd.folder, spark_ml_dir=tmp_path / "native"
    )
    model = LogisticRegressionModel.load(str(tmp_path / "native"))
    assert [row.weight for row in sorted(terms_df.collect())] == [
        model.intercept,
        *model.coefficients,
    ]


@pytest.mark.parametrize("labels", [[0] * 12, [1]])
def test_single_class_yields_null_loss_and_no_weights(spark, tmp_path, labels):
    lab_dir = write_vector_dataset(tmp_path, {"only": labels})
    fits = training.classifier_tune_and_train(spark, lab_dir).collect()
    assert [row.loss for row in fits] == [None] * 9
    assert training.classifier_fit(spark, lab_dir).isEmpty()


@pytest.mark.parametrize(
    "job",
    [
        training.classifier_tune_and_train,
        training.classifier_fit,
        training.slide_cross_validation,
    ],
)
def test_empty_input_returns_no_rows(spark, empty, job):
    assert job(spark, empty.folder).isEmpty()


@pytest.mark.parametrize("lab", ["sample", "odd"], indirect=True)
def test_fit_minimizes_elastic_net_objective(spark, lab):
    x, y = load_features_and_labels(lab)
    std, l1_reg = x.std(axis=0, ddof=1), math.exp(-3)
    l2_reg = math.exp(-1) - l1_reg
    non_constant = np.ptp(x, axis=0) > 0

    def objective(margins, coef):
        losses = np.logaddexp(0, margins) - y * margins
        return losses.mean() + l1_reg * np.abs(coef).sum() + l2_reg / 2 * coef @ coef

    z = (x - x.mean(axis=0))[:, non_constant] / std[non_constant]
    coef, bias, step_size = np.zeros(z.shape[1]), 0.0, 0.05
    for _ in range(3000):
        errors = 1 / (1 + np.exp(-bias - z @ coef)) - y
        coef, bias = (
            coef - step_size * (errors @ z / len(y) + l2_reg * coef),
            bias - step_size * errors.mean(),
        )
        coef = np.sign(coef) * np.maximum(np.abs(coef) - step_size * l1_reg, 0)

    rows = training.classifier_fit(spark, lab.folder).orderBy("term").collect()
    assert [(row.term, row.n_examples) for row in rows] == [
        (k, len(y)) for k in range(-1, 64)
    ]
    intercept, *weights = [row.weight for row in rows]
    assert not np.array(weights)[~non_constant].any()
    actual_objective = objective(intercept + x @ weights, weights * std)
    assert actual_objective == pytest.approx(objective(bias + z @ coef, coef), rel=1e-4)


def test_saved_model_scores_match_spark_ml(spark, odd, tmp_path):
    examples_df = examples(read_input(spark, odd.folder, "patch_vectors"))
    model = fit(as_vectors(examples_df), ElasticNetParams())
    expected_df = tuning.add_margin(as_vectors(examples_df), model).select(
        "vector_id", "margin"
    )
    model.save(str(tmp_path / "native"))
    Classifier.from_model(model).save(spark, str(tmp_path / "plain"))
    for name in ("native", "plain"):
        loaded = Classifier.load(spark, str(tmp_path / name))
        assert loaded.parameters == ElasticNetParams()._asdict()
        assert_rows_equal(
            examples_df.select("vector_id", loaded.margin().alias("margin")),
            expected_df,
            1e-12,
        )


def test_missing_model_error_includes_model_name(spark, odd, tmp_path):
    with pytest.raises(FileNotFoundError, match="nothing"):
        Classifier.load(spark, str(tmp_path / "nothing"))
    with pytest.raises(LookupError, match="nothing"):
        load_classifier(read_input(spark, odd.folder, "stored_models"), "nothing")


@pytest.mark.parametrize(
    "ranked, column", [(False, "prediction"), (True, "rawPrediction")]
)
def test_loss_matches_spark_ml_evaluator(spark, sample, ranked, column):
    labelled_df = as_vectors(
        examples(read_input(spark, sample.folder, "patch_vectors"))
    )
    model = fit(labelled_df, ElasticNetParams())
    evaluator = BinaryClassificationEvaluator(rawPredictionCol=column, numBins=0)
    auc = evaluator.evaluate(model.transform(labelled_df))
    assert tuning.compute_loss(labelled_df, model, ranked) == pytest.approx(-auc)


def test_cross_validation_generalizes_to_held_out_slides(spark, sample, tmp_path):
    scores_pdf = training.slide_cross_validation(
        spark, sample.folder, tmp_path
    ).toPandas()
    assert len(scores_pdf) == len(load_features_and_labels(sample)[1])
    assert set(scores_pdf.fold) == set(range(5))
    assert scores_pdf.groupby("pid").fold.nunique().max() == 1
    assert area_under_roc(scores_pdf.p, scores_pdf.label) >= 0.85
    expected_metrics = [
        {
            "fold": fold,
            "n_examples": len(fold_pdf),
            "auc": area_under_roc(fold_pdf.p, fold_pdf.label),
        }
        for fold, fold_pdf in scores_pdf.groupby("fold")
    ]
    assert_rows_equal(Table(spark, tmp_path / "folds").read(), expected_metrics)


def test_slide_labels_do_not_leak_into_own_scores(spark, odd):
    labelled_df = as_vectors(examples(read_input(spark, odd.folder, "patch_vectors")))
    flipped_df = labelled_df.withColumn(
        "label", F.expr("IF(pid = 'slide4', 1 - label, label)")
    )
    before_df, after_df = (
        tuning.cross_validate(df, ElasticNetParams())
        .where("pid = 'slide4'")
        .drop("label")
        for df in (labelled_df, flipped_df)
    )
    assert_rows_equal(after_df, before_df)


def test_fold_with_single_class_training_data_has_null_scores(spark, tmp_path):
    lab_dir = write_vector_dataset(tmp_path, {"a": [0, 1, 1], "b": [0, 0], "c": [0]})
    rows = training.slide_cross_validation(spark, lab_dir).collect()
    assert {(row.pid, row.p is None) for row in rows} == {
        ("a", True),
        ("b", False),
        ("c", False),
    }


def test_resume_plan_samples_remaining_trials_from_search_space(spark, lab):
    plan_df = training.search_resume_plan(spark, lab.folder)
    expected_slots = lab.sql(
        """SELECT search_id, unnest(range(done + 1, 9)) AS slot, 10 AS max_iter FROM (
            SELECT search_id,
                   count(DISTINCT trial_id) FILTER (trial_status = 'ok' AND isfinite(loss)) AS done
            FROM tuning_trials GROUP BY search_id)"""
    )
    assert_rows_equal(plan_df.select("search_id", "slot", "max_iter"), expected_slots)
    assert_rows_equal(plan_df, training.search_resume_plan(spark, lab.folder), 0)
    plan_pdf = plan_df.toPandas()
    for name, midpoint in (("reg", -1), ("elastic_net", -2)):
        log_values = plan_pdf[f"log_{name}"]
        assert (
            log_values.is_unique
            and log_values.between(midpoint - 1, midpoint + 1).all()
        )
        assert abs((log_values - midpoint).sum()) <= 2.5 * math.sqrt(len(plan_pdf))
        assert np.allclose(np.exp(log_values), plan_pdf[f"{name}_param"])
