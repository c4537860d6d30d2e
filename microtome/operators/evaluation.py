"""Binary classification metrics. Inputs have a 0/1 ``label`` and a ``margin``."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from microtome.functions.vectors import double_array, softplus
from microtome.operators.classifier import Classifier
from microtome.operators.running import add_running_totals

# These settings bound the error in each class's margin CDF to 0.00035, and therefore the AUC error
# to twice that.
_N_QUANTILES = 2000
_SKETCH_ACCURACY = 10_000


def margins_by_model(
    labelled_df: DataFrame, models: Mapping[str, Classifier]
) -> DataFrame:
    """Score each row once per model, replacing ``features`` with ``model_name`` and ``margin``."""
    margins = {
        f"_margin_{i}": model.margin() for i, model in enumerate(models.values())
    }
    model_names = F.array(*map(F.lit, models)).cast("array<string>")
    exploded_margins = F.posexplode(F.array(*margins).cast("array<double>")).alias(
        "_model", "margin"
    )
    scored_df = labelled_df.withColumns(margins).select(
        *labelled_df.drop("features").columns, exploded_margins
    )
    return scored_df.withColumn("model_name", model_names[F.col("_model")]).drop(
        "_model"
    )


def outcome() -> Column:
    """Return each row's confusion matrix category: ``tp``, ``fp``, ``fn`` or ``tn``."""
    return F.expr(
        "IF(margin > 0, IF(label = 1, 'tp', 'fp'), IF(label = 1, 'fn', 'tn'))"
    )


def confusion_metrics(
    outcomes_df: DataFrame, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Count each ``outcome`` and compute the AUC of the 0/1 predictions (balanced accuracy)."""
    counts = [
        F.expr(f"count_if(outcome = '{name}') AS {name}")
        for name in ("tp", "fp", "tn", "fn")
    ]
    auc = F.expr("(try_divide(tp, tp + fn) + try_divide(tn, tn + fp)) / 2")
    return outcomes_df.groupBy(*group_keys).agg(*counts).withColumn("auc", auc)


def _class_counts_by_margin(
    scored_df: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    return scored_df.groupBy(*group_keys, "margin").agg(
        F.expr("count_if(label = 1) AS positives"),
        F.expr("count_if(label = 0) AS negatives"),
    )


def _cumulative_class_counts(
    scored_df: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    sums = {"step": F.lit(1), "tp": F.col("positives"), "fp": F.col("negatives")}
    return add_running_totals(
        _class_counts_by_margin(scored_df, group_keys),
        group_keys,
        [F.desc("margin")],
        sums,
    )


def _auc_expr() -> Column:
    """Aggregate AUC over thresholds: each negative counts higher-ranked positives, ties as half."""
    n_pairs_sql = "double(sum(positives)) * sum(negatives)"
    return F.expr(
        f"try_divide(sum(negatives * (tp - positives / 2)), {n_pairs_sql}) AS auc"
    )


def roc_curves(scored_df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Return one ROC point per distinct margin, numbered from the highest threshold down."""
    return _cumulative_class_counts(scored_df, group_keys).selectExpr(
        *group_keys,
        "step",
        "margin AS threshold",
        "tp",
        "fp",
        "try_divide(tp, tp_total) AS tpr",
        "try_divide(fp, fp_total) AS fpr",
        "tp / (tp + fp) AS ppv",
    )


def exact_auc(scored_df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Compute the ROC AUC without binning; it is null if either class is absent."""
    class_counts = F.sum("positives").alias("n_positive"), F.sum("negatives").alias(
        "n_negative"
    )
    return (
        _cumulative_class_counts(scored_df, group_keys)
        .groupBy(*group_keys)
        .agg(*class_counts, _auc_expr())
    )


def approximate_auc(scored_df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Estimate the AUC to within 0.001 in one pass, shuffling only a quantile sketch per class."""
    probabilities = double_array(
        [(i + 0.5) / _N_QUANTILES for i in range(_N_QUANTILES)]
    )
    sketches_df = scored_df.groupBy(*group_keys, "label").agg(
        F.count("*").alias("n"),
        F.percentile_approx("margin", probabilities, _SKETCH_ACCURACY).alias(
            "quantiles"
        ),
    )
    # From here on, each group has at most 2 * _N_QUANTILES rows.
    group_window = Window.partitionBy(*group_keys)
    with_totals_df = sketches_df.withColumn("n_examples", F.sum("n").over(group_window))
    counts_df = _class_counts_by_margin(
        with_totals_df.withColumn("margin", F.explode("quantiles")),
        [*group_keys, "n_examples"],
    )
    curve_df = counts_df.withColumn(
        "tp", F.sum("positives").over(group_window.orderBy(F.desc("margin")))
    )
    return curve_df.groupBy(*group_keys, "n_examples").agg(_auc_expr())


def errors_by_slide(scored_df: DataFrame) -> DataFrame:
    """Report each slide's false negatives, false positives, log loss and highest-loss vector."""
    signed_margin = F.when(F.col("label") == 1, F.col("margin")).otherwise(
        -F.col("margin")
    )
    return scored_df.groupBy("pid").agg(
        F.count("*").alias("n_patches"),
        F.count_if(outcome() == "fn").alias("n_missed"),
        F.count_if(outcome() == "fp").alias("n_false_alarms"),
        F.avg(softplus(-signed_margin)).alias("log_loss"),
        F.min(F.struct(signed_margin, "vector_id"))["vector_id"].alias(
            "worst_vector_id"
        ),
    )
