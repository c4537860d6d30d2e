"""Jobs for train/test splitting, hyperparameter tuning, training and trial log analysis.

The classifier is an elastic-net logistic regression. An *example* is a row of ``patch_vectors``
with 64 finite features and a label of 0 or 1. If ``features_dir`` is set, a job trains instead on
the ``features`` table written by ``patch_feature_build``, ``pretrained_network_features`` or
``stream_patch_features``. If ``spark_ml_dir`` is set, the model is also saved there in Spark ML's
native format; that folder must not already exist.
"""

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from microtome.functions.geometry import Scale
from microtome.functions.vectors import sigmoid
from microtome.operators.annotations import CENTER_KEY
from microtome.operators.classifier import Classifier, ElasticNetParams, fit
from microtome.operators.evaluation import exact_auc
from microtome.operators.features import as_vectors, examples, get_patch_scale
from microtome.operators.trials import (
    N_TRIALS,
    get_best_trials,
    sample_trials,
    history,
    find_pending_slots,
)
from microtome.operators.tuning import (
    SPLIT_SEED,
    TRAIN_SHARE,
    cross_validate,
    compute_loss,
    search,
    assign_split,
    training_set,
)
from microtome.sources.documents import write_report
from microtome.sources.lab import read_input
from microtome.sources.rows import create_small_df
from microtome.sources.table import Table
from microtome.workspace import resolve_output_folder

_FITS_SCHEMA = (
    "trial_no int, max_iter int, reg_param double, elastic_net_param double, n_examples bigint,"
    " n_fit bigint, loss double, intercept double, coefficients array<double>"
)
_TERMS_SCHEMA = "term int, weight double, n_examples bigint"
_DEFAULT_PARAMETERS = ElasticNetParams()


def train_test_split(
    spark: SparkSession,
    data_dir: str,
    train_share: float = TRAIN_SHARE,
    seed: int = SPLIT_SEED,
) -> DataFrame:
    """Assign examples to a pseudo-random train/test split, stable under reordering and compaction.

    ``side`` is derived from the slide and patch centre, so duplicate patches get the same split.
    """
    labelled_df = examples(read_input(spark, data_dir, "patch_vectors"))
    split_col = assign_split(train_share, seed).alias("side")
    return labelled_df.select("vector_id", *CENTER_KEY, "label", split_col)


def classifier_tune_and_train(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    features_dir: str | None = None,
    n_trials: int = N_TRIALS,
    ranked: bool = False,
    spark_ml_dir: str | None = None,
) -> DataFrame:
    """Tune a classifier on a 70/30 split, refit the best trial on all examples and save it.

    Rows with ``trial_no`` >= 1 are the trials, evaluated on the hold-out split and logged to
    ``trials`` so that a restart on the same examples can resume. Row 0 is the saved ``model``; it
    has no hold-out set, so its loss is the training loss. The loss is the negative AUC of the 0/1
    predictions, or of the scores if ``ranked`` is true.
    """
    folder = resolve_output_folder(spark, "classifier_tune_and_train", out_dir)
    trial_log = Table(spark, f"{folder}/trials")
    raw_df, labelled_df = _load_training_data(spark, data_dir, features_dir)
    with training_set(labelled_df.select(*CENTER_KEY, "label", "features")) as dataset:
        df, n_examples = dataset.rows, dataset.n_examples
        positive_ratio = dataset.n_tumor / n_examples if n_examples else None
        n_excluded = raw_df.count() - n_examples
        write_report(
            spark,
            folder,
            "examples",
            n_examples=n_examples,
            positive_ratio=positive_ratio,
            n_left_out=n_excluded,
        )
        if not n_examples:
            return create_small_df(spark, [], _FITS_SCHEMA)
        model = fit(
            df, search(df, trial_log, n_trials, ranked=ranked, at_once=dataset.at_once)
        )
        loss = compute_loss(df, model, ranked)
    model_path = _save_model(spark, model, folder, features_dir, spark_ml_dir)
    write_report(spark, folder, "model", location=model_path, loss=loss)
    saved_model = Classifier.load(spark, model_path)
    refit_record = {
        "trial_no": 0,
        "n_examples": n_examples,
        "n_fit": n_examples,
        "loss": loss,
    }
    refit_df = create_small_df(
        spark,
        [refit_record | saved_model.parameters | saved_model._asdict()],
        _FITS_SCHEMA,
    )
    trials_df = trial_log.read().filter(F.col("trial_no") <= n_trials)
    return refit_df.union(
        trials_df.withColumn("n_examples", F.lit(n_examples)).select(*refit_df.columns)
    )


def classifier_fit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    features_dir: str | None = None,
    max_iter: int = 100,
    reg_param: float = _DEFAULT_PARAMETERS.reg_param,
    elastic_net_param: float = _DEFAULT_PARAMETERS.elastic_net_param,
    spark_ml_dir: str | None = None,
) -> DataFrame:
    """Fit a classifier on all examples with the given hyperparameters and save it as ``model``.

    Returns the saved model's weights, with the intercept as term -1. If either class has no
    examples, training is skipped and an empty DataFrame is returned.
    """
    folder = resolve_output_folder(spark, "classifier_fit", out_dir)
    _, labelled_df = _load_training_data(spark, data_dir, features_dir)
    with training_set(labelled_df.select("label", "features")) as dataset:
        if not dataset.has_both_classes:
            return create_small_df(spark, [], _TERMS_SCHEMA)
        model = fit(
            dataset.rows, ElasticNetParams(max_iter, reg_param, elastic_net_param)
        )
    saved_model = Classifier.load(
        spark, _save_model(spark, model, folder, features_dir, spark_ml_dir)
    )
    terms = [
        {"term": term, "weight": weight, "n_examples": dataset.n_examples}
        for term, weight in enumerate(
            [saved_model.intercept, *saved_model.coefficients], start=-1
        )
    ]
    return create_small_df(spark, terms, _TERMS_SCHEMA)


def slide_cross_validation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, n_folds: int = 5
) -> DataFrame:
    """Run k-fold cross-validation grouped by slide to estimate performance on unseen slides.

    Returns an out-of-fold prediction for each example and writes each fold's size and AUC to the
    ``folds`` table. ``p`` is null where the training folds lack a class.
    """
    folder = resolve_output_folder(spark, "slide_cross_validation", out_dir)
    _, labelled_df = _load_training_data(spark, data_dir)
    columns = "vector_id", "pid", "label"
    scored_df = cross_validate(
        labelled_df.select(*columns, "features"), _DEFAULT_PARAMETERS, n_folds
    )
    fold_sizes = scored_df.groupBy("fold").agg(F.count("*").alias("n_examples"))
    fold_aucs = exact_auc(scored_df.filter("margin IS NOT NULL"), ["fold"]).select(
        "fold", "auc"
    )
    Table(spark, f"{folder}/folds").overwrite(
        fold_sizes.join(fold_aucs, "fold", "left")
    )
    return scored_df.select(*columns, "fold", sigmoid("margin").alias("p"))


def search_resume_plan(
    spark: SparkSession, data_dir: str, n_trials: int = N_TRIALS
) -> DataFrame:
    """Sample hyperparameters for the remaining trials of each logged search.

    Returns one row per successful trial that a search still needs. Sampling depends only on the
    search and the trial slot, so it is deterministic across runs.
    """
    return sample_trials(
        find_pending_slots(read_input(spark, data_dir, "tuning_trials"), n_trials)
    )


def trial_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged search's trials with linear-scale hyperparameters and running best loss.

    Trials are numbered in completion order. Failed trials are included with a null AUC.
    """
    return history(read_input(spark, data_dir, "tuning_trials"))


def best_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged search's best hyperparameters for training the final model.

    Selects the successful trial with the lowest loss. A search with no successful trial is
    returned with null trial columns.
    """
    return get_best_trials(read_input(spark, data_dir, "tuning_trials"))


def _save_model(
    spark: SparkSession,
    model: LogisticRegressionModel,
    folder: str,
    features_dir: str | None,
    spark_ml_dir: str | None,
) -> str:
    if spark_ml_dir is not None:
        model.save(str(spark_ml_dir))
    scale = (
        Scale() if features_dir is None else get_patch_scale(Table(spark, features_dir))
    )
    return Classifier.from_model(model, scale).save(spark, f"{folder}/model")


def _load_training_data(
    spark: SparkSession, data_dir: str, features_dir: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the unfiltered rows and the valid examples, the latter with features as ML vectors."""
    if features_dir is not None:
        features_df = Table(spark, features_dir).read()
        return features_df, as_vectors(features_df)
    raw_df = read_input(spark, data_dir, "patch_vectors")
    return raw_df, as_vectors(examples(raw_df))
