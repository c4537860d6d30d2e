"""Model selection and validation: holdout split, hyperparameter search and cross-validation.

Inputs must have the patch center, a binary ``label`` and a ``features`` vector column.
"""

import contextlib
import functools
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from microtome.functions.draws import seeded_uniform
from microtome.operators.annotations import CENTER_KEY
from microtome.operators.classifier import Classifier, ElasticNetParams, fit
from microtome.operators.evaluation import confusion_metrics, exact_auc, outcome
from microtome.operators.joins import join_lookup
from microtome.operators.running import add_running_totals
from microtome.operators.trials import N_TRIALS, SEARCH_SEED, sample_trials
from microtome.sources.rows import create_small_df
from microtome.sources.signatures import checksum, signature
from microtome.sources.table import Table
from microtome.workspace import cached, checkpoint, run_concurrently

# Holdout split settings.
TRAIN_SHARE = 0.7
SPLIT_SEED = 42

_VALUES_PER_TASK = 2 << 20
_CACHED_VALUES_PER_CORE = 48 << 20
_LOG_SCHEMA = (
    "trial_no int, max_iter int, log_reg double, log_elastic_net double, reg_param double,"
    " elastic_net_param double, trial_status string, n_fit bigint, loss double, intercept double,"
    " coefficients array<double>, finished_at timestamp"
)


def assign_split(train_fraction: float = TRAIN_SHARE, seed: int = SPLIT_SEED) -> Column:
    """Assign ``train`` or ``test`` by patch center, so duplicates cannot leak across splits."""
    return F.when(
        seeded_uniform(seed, *CENTER_KEY) < train_fraction, "train"
    ).otherwise("test")


class TrainingSet(NamedTuple):
    """Cached training examples, their counts, and the maximum number of concurrent fits."""

    rows: DataFrame
    n_examples: int
    n_tumor: int
    at_once: int

    @property
    def has_both_classes(self) -> bool:
        return 0 < self.n_tumor < self.n_examples


@contextlib.contextmanager
def training_set(
    labelled: DataFrame, order_by: str | None = None
) -> Iterator[TrainingSet]:
    """Cache and count the examples.

    Every iteration of every fit runs one task per partition, so small partitions are coalesced.
    Spark ML caches its own copy of the examples for each fit, so concurrency is limited by how
    many copies fit in memory. Fits that sample rows by position need ``order_by``, a unique
    column, to produce the same model regardless of input partitioning and order.
    """
    with cached(labelled):
        n_examples, n_tumor, n_values = labelled.agg(
            F.count("*"),
            F.count_if(F.col("label") == 1),
            F.coalesce(F.sum(F.size(vector_to_array("features"))), F.lit(0)),
        ).first()
        n_tasks = 1 + n_values // _VALUES_PER_TASK
        examples_df = labelled.coalesce(n_tasks)
        if order_by:
            repartitioned_df = labelled.repartition(n_tasks, order_by)
            examples_df = checkpoint(repartitioned_df.sortWithinPartitions(order_by))
        cache_capacity = (
            labelled.sparkSession.sparkContext.defaultParallelism
            * _CACHED_VALUES_PER_CORE
        )
        yield TrainingSet(
            examples_df,
            n_examples,
            n_tumor,
            min(1 + cache_capacity // (n_values + 1), N_TRIALS),
        )


def add_margin(labelled: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Replace the ``features`` column with the model's ``margin``."""
    margin = vector_to_array("rawPrediction")[1].alias("margin")
    return model.transform(labelled).select(*labelled.drop("features").columns, margin)


def compute_loss(
    labelled: DataFrame, model: LogisticRegressionModel, ranked: bool = False
) -> float | None:
    """Return the negated AUC of the 0/1 predictions (scores if ``ranked``); None if single-class."""
    scored_df = add_margin(labelled, model)
    metrics_df = (
        exact_auc(scored_df, [])
        if ranked
        else confusion_metrics(scored_df.withColumn("outcome", outcome()))
    )
    return metrics_df.select(0 - F.col("auc")).first()[0]


def search(
    labelled: DataFrame,
    log_table: Table,
    n_trials: int = N_TRIALS,
    seed: int = SEARCH_SEED,
    ranked: bool = False,
    at_once: int = 1,
) -> ElasticNetParams:
    """Run a random search on a holdout split and return the best hyperparameters.

    Ties go to the lowest trial number. Each trial is appended to the log when it finishes, and
    logged trials are not rerun. The log is reset if the examples, seed or metric change.
    """
    spark = labelled.sparkSession
    train_df, test_df = (
        labelled.filter(assign_split() == split) for split in ("train", "test")
    )
    n_train, data_checksum = labelled.agg(
        F.count_if(assign_split() == "train"), checksum(labelled)
    ).first()
    log_table = Table(
        spark, log_table.path, made_from=signature(n_train, data_checksum, seed, ranked)
    )

    def run_trial(trial: Row) -> None:
        entry = trial.asDict() | {"n_fit": n_train, "loss": None}
        if n_train:
            model = fit(train_df, _get_trial_parameters(trial))
            entry |= Classifier.from_model(model)._asdict() | {
                "loss": compute_loss(test_df, model, ranked)
            }
        entry["trial_status"] = "fail" if entry["loss"] is None else "ok"
        entry["finished_at"] = datetime.now(UTC)
        log_table.append(
            create_small_df(spark, [entry], _LOG_SCHEMA), f"trial-{trial.trial_no}"
        )

    slots_df = spark.range(1, n_trials + 1, numPartitions=1).selectExpr(
        "int(id) AS trial_no"
    )
    trials = sample_trials(slots_df, seed).collect()
    pending_trials = [
        trial for trial in trials if not log_table.contains(f"trial-{trial.trial_no}")
    ]
    run_concurrently(
        spark,
        [functools.partial(run_trial, trial) for trial in pending_trials],
        at_once,
    )
    results_df = log_table.read().filter(F.col("trial_no") <= n_trials)
    sorted_df = results_df.orderBy(F.asc_nulls_last("loss"), "trial_no")
    return _get_trial_parameters(sorted_df.select(*ElasticNetParams._fields).first())


def _get_trial_parameters(trial: Row) -> ElasticNetParams:
    return ElasticNetParams(*(trial[name] for name in ElasticNetParams._fields))


def assign_slide_folds(
    labelled: DataFrame, n_folds: int, seed: int = SPLIT_SEED
) -> DataFrame:
    """Assign slides to folds round-robin in random order, avoiding empty folds where possible."""
    slides_df = (
        labelled.select("pid")
        .distinct()
        .withColumn("draw", seeded_uniform(seed, "pid"))
    )
    numbered_df = add_running_totals(slides_df, [], ["draw", "pid"], {"turn": F.lit(1)})
    return numbered_df.select(
        "pid", ((F.col("turn") - 1) % n_folds).cast("int").alias("fold")
    )


def cross_validate(
    labelled: DataFrame, parameters: ElasticNetParams, n_folds: int = 5
) -> DataFrame:
    """Run k-fold cross-validation grouped by slide, adding ``fold`` and the out-of-fold ``margin``.

    The margin is null if the training folds do not contain both classes.
    """

    def score_fold(
        examples_df: DataFrame, fold: int, fold_labels: list[Row]
    ) -> DataFrame:
        holdout_df = examples_df.filter(F.col("fold") == fold)
        if {row.label for row in fold_labels if row.fold != fold} != {0, 1}:
            return holdout_df.drop("features").withColumn(
                "margin", F.lit(None).cast("double")
            )
        return add_margin(
            holdout_df, fit(examples_df.filter(F.col("fold") != fold), parameters)
        )

    folds_df = checkpoint(assign_slide_folds(labelled, n_folds))
    with training_set(join_lookup(labelled, folds_df, ["pid"])) as dataset:
        fold_labels = dataset.rows.select("fold", "label").distinct().collect()
        fold_jobs = [
            functools.partial(score_fold, dataset.rows, fold, fold_labels)
            for fold in range(n_folds)
        ]
        scored_dfs = run_concurrently(labelled.sparkSession, fold_jobs, dataset.at_once)
        return checkpoint(functools.reduce(DataFrame.unionByName, scored_dfs))
