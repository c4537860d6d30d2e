"""Gradient-boosted tree classifier for PII candidates, with a calibrated threshold per kind."""

import dataclasses
import re
from collections.abc import Iterator

from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from microtome.functions.draws import seeded_uniform
from microtome.llm.frames import sanitize_text
from microtome.llm.pii.candidates import KINDS, candidate_spans
from microtome.sources.documents import Document
from microtome.workspace import checkpoint, checkpoint_with_metrics

_SPLIT = re.compile(r"If \(feature (\d+) <= (\S+)\)")
_CALIBRATION_FRACTION = 0.25
_CANDIDATES_PER_TASK = 10_000
_THRESHOLDS = [step / 20 for step in range(1, 20)]


@dataclasses.dataclass(frozen=True)
class Detector:
    """A SQL expression for a span's probability given its ``features``, and per-kind thresholds.

    Storing the model as an expression lets it score a document's spans in-row, without a shuffle.
    """

    probability_sql: str
    thresholds: dict[str, float]

    def save(self, spark: SparkSession, folder: str) -> None:
        Document(spark, folder).write(dataclasses.asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Detector":
        if (saved := Document(spark, folder).read()) is None:
            raise FileNotFoundError(f"no detector at {folder}")
        return cls(**saved)


def fit_detector(
    labelled: DataFrame,
    *,
    max_candidates: int = 40_000,
    n_trees: int = 12,
    depth: int = 7,
    recall_weight: float = 2.0,
    seed: int = 42,
) -> Detector:
    """Fit on rows of ``text`` and ``spans``, each span a struct of ``kind``, ``start`` and ``end``.

    A candidate is positive if it exactly matches a labelled span; null ``spans`` count as empty. At
    most ``max_candidates`` are sampled by hash. Candidates from 75% of the texts train the trees.
    The rest are held out to calibrate the margin into a probability by Platt scaling, and to select
    the threshold for each kind that maximises the F-beta score, with ``recall_weight`` as beta.
    Ties go to the threshold closest to 0.5.
    """
    train_df, calibration_df = _labelled_candidates(labelled, max_candidates, seed)
    gbt = GBTClassifier(
        maxIter=n_trees, maxDepth=depth, stepSize=0.5, maxBins=64, seed=seed
    )
    gbt_model = gbt.fit(train_df.withColumn("features", array_to_vector("features")))
    margin = " + ".join(
        f"{weight}D * {_tree_to_sql(iter(tree.toDebugString.splitlines()[1:]))}"
        for weight, tree in zip(gbt_model.treeWeights, gbt_model.trees)
    )
    # Inside a lambda the trees are interpreted, which is faster than codegen for so large an expression.
    margins = checkpoint(
        calibration_df.selectExpr(
            "kind", "label", f"transform(array(features), features -> {margin}) m"
        )
    )
    calibrator = LogisticRegression(regParam=1e-3, maxIter=15)
    platt_model = calibrator.fit(margins.withColumn("features", array_to_vector("m")))

    def build_probability_sql(margin_sql: str) -> str:
        logit = f"{platt_model.coefficients[0]:.6f}D * ({margin_sql}) + {platt_model.intercept:.6f}D"
        return f"1 / (1 + exp(-({logit})))"

    scored = margins.withColumn("p", F.expr(build_probability_sql("m[0]")))
    thresholds = dict.fromkeys(KINDS, 0.5) | _best_thresholds(scored, recall_weight)
    return Detector(build_probability_sql(margin), thresholds)


def _labelled_candidates(
    labelled: DataFrame, limit: int, seed: int
) -> tuple[DataFrame, DataFrame]:
    def matches_candidate(span: Column) -> Column:
        conditions = [span[name] == F.col(name) for name in ("kind", "start", "end")]
        return conditions[0] & conditions[1] & conditions[2]

    candidates = labelled.select(
        "spans",
        F.xxhash64("text").alias("key"),
        F.inline(candidate_spans(sanitize_text("text"))),
    )
    examples = candidates.select(
        "kind",
        "features",
        F.coalesce(F.exists("spans", matches_candidate), F.lit(False))
        .cast("int")
        .alias("label"),
        (seeded_uniform(seed, "key") < _CALIBRATION_FRACTION).alias("held_out"),
        seeded_uniform(seed, "key", "kind", "start").alias("draw"),
    )
    sample = (
        examples.orderBy("draw")
        .limit(limit)
        .repartition(-(-limit // _CANDIDATES_PER_TASK))
    )
    sample, metrics = checkpoint_with_metrics(
        sample, cases=F.collect_set(F.struct("held_out", "label"))
    )
    if len(metrics["cases"]) < 4:
        raise ValueError(
            "too few right and wrong candidates to fit and calibrate a detector"
        )
    return sample.filter("NOT held_out"), sample.filter("held_out")


def _tree_to_sql(lines: Iterator[str]) -> str:
    """Convert the subtree that starts at the next line of a Spark ML debug string to SQL."""
    line = next(lines).strip()
    if not (split := _SPLIT.fullmatch(line)):
        return f"{float(line.removeprefix('Predict:')):.6f}D"
    left = _tree_to_sql(lines)
    _else = next(lines)
    right = _tree_to_sql(lines)
    return (
        left
        if left == right
        else f"IF(features[{split[1]}] <= {split[2]}D, {left}, {right})"
    )


def _best_thresholds(scored: DataFrame, recall_weight: float) -> dict[str, float]:
    predicted = (F.col("p") >= F.col("threshold")).cast("int")
    beta_squared = recall_weight**2
    f_beta = F.try_divide(
        (1 + beta_squared) * F.sum(predicted * F.col("label")),
        beta_squared * F.sum("label") + F.sum(predicted),
    )
    with_thresholds = scored.withColumn("threshold", F.explode(F.lit(_THRESHOLDS)))
    threshold_scores = with_thresholds.groupBy("kind", "threshold").agg(
        f_beta.alias("measure")
    )
    ranking_key = F.struct(
        "measure", -F.abs(F.col("threshold") - 0.5), -F.col("threshold")
    )
    return dict(
        threshold_scores.groupBy("kind")
        .agg(F.max_by("threshold", ranking_key))
        .collect()
    )
