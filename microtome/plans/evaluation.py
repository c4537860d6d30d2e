"""Jobs that evaluate saved classifiers on the stored examples or the validation lists.

A classifier's *margin* for a patch is its linear score. A positive margin predicts tumour.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from microtome.operators.annotations import CENTER_KEY, VALIDATION_LISTS
from microtome.operators.classifier import load_classifiers, with_prediction
from microtome.operators.evaluation import (
    approximate_auc,
    confusion_metrics,
    errors_by_slide,
    exact_auc,
    margins_by_model,
    outcome,
    roc_curves,
)
from microtome.operators.features import ARCHIVE_WIDTH, examples
from microtome.operators.networks import Network
from microtome.operators.slide_sets import Slides
from microtome.plans.inputs import (
    ARCHIVE_MODEL,
    resolve_slides,
    read_listed_points,
    load_scorer_with_scale,
)
from microtome.sources.documents import write_report
from microtome.sources.lab import read_input
from microtome.sources.table import Table
from microtome.workspace import resolve_output_folder


def auc_hard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's confusion matrix and the AUC of its 0/1 predictions.

    This AUC is the mean of the true positive and true negative rates, and is the tuning metric.
    """
    models, scored = _score_examples(spark, data_dir)
    metrics = confusion_metrics(scored.withColumn("outcome", outcome()), ["model_name"])
    return _left_join_metrics(models, metrics, "tp", "fp", "tn", "fn").withColumn(
        "loss", 0 - F.col("auc")
    )


def auc_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's exact area under the ROC curve.

    This is the probability that a tumour example has a higher margin than a normal one, with ties
    counting as half.
    """
    models, scored = _score_examples(spark, data_dir)
    return _left_join_metrics(
        models, exact_auc(scored, ["model_name"]), "n_positive", "n_negative"
    )


def auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each classifier's area under the ROC curve without sorting the examples.

    The estimate is accurate to within 0.001 and takes a single pass regardless of table size.
    """
    models, scored = _score_examples(spark, data_dir)
    return _left_join_metrics(
        models, approximate_auc(scored, ["model_name"]), "n_examples"
    )


def roc_curve(
    spark: SparkSession, data_dir: str, model_name: str = ARCHIVE_MODEL
) -> DataFrame:
    """Compute one classifier's full ROC and precision curves for choosing a decision threshold.

    Returns one row per distinct margin, ranked in descending order, with the counts and rates at
    or above that threshold.
    """
    _, scored = _score_examples(spark, data_dir, model_name)
    return roc_curves(scored, ["model_name"]).drop("model_name")


def slide_error_report(
    spark: SparkSession, data_dir: str, model_name: str = ARCHIVE_MODEL
) -> DataFrame:
    """Summarize a classifier's errors by slide, including each slide's highest-loss patch.

    Returns one row per slide with its false negatives, false positives and mean log loss.
    """
    _, scored = _score_examples(spark, data_dir, model_name)
    return errors_by_slide(scored)


def validation_list_evaluation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    slides: Slides | None = None,
    network: Network | None = None,
) -> DataFrame:
    """Evaluate the slide classifier by extracting and scoring a patch for each validation point.

    Writes each point's ``p`` and ``outcome`` (tp, fp, tn or fn) to ``verdicts``, and the confusion
    matrix and the AUC of the 0/1 predictions to the ``validation`` report.
    """
    folder = resolve_output_folder(spark, "validation_list_evaluation", out_dir)
    scorer, scale = load_scorer_with_scale(spark, data_dir, folder, model_dir, network)
    slides = resolve_slides(spark, data_dir, slides, folder).at(scale)
    validation_points = read_listed_points(spark, data_dir, slides, VALIDATION_LISTS)
    points = validation_points.select("line_id", *CENTER_KEY, "label")
    scored = slides.map_patches(points, scorer)
    table = Table(spark, f"{folder}/verdicts")
    predictions = table.overwrite(
        with_prediction(scored.withColumn("outcome", outcome()))
    ).read()
    write_report(
        spark, folder, "validation", **confusion_metrics(predictions).first().asDict()
    )
    return predictions.select(*points.columns, "p", "outcome")


def _score_examples(
    spark: SparkSession, data_dir: str, model_name: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the models matching the stored vectors' dimension, and their margins per example."""
    models = read_input(spark, data_dir, "stored_models")
    models = models.filter(F.array_size("coefficients") == ARCHIVE_WIDTH)
    if model_name is not None:
        models = models.filter(F.col("model_name") == model_name)
    labelled_examples = examples(read_input(spark, data_dir, "patch_vectors"))
    return models.select("model_name"), margins_by_model(
        labelled_examples, load_classifiers(models)
    )


def _left_join_metrics(
    models: DataFrame, metrics: DataFrame, *count_cols: str
) -> DataFrame:
    """Left join metrics to models, so a model with no examples is kept with zero counts."""
    return models.join(metrics, "model_name", "left").fillna(0, list(count_cols))
