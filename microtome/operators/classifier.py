"""Training, persistence and scoring for the logistic regression tumour classifier."""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from microtome.functions.geometry import PATCH, Scale
from microtome.functions.vectors import dot, sigmoid
from microtome.operators.networks import Network, count_features, load_featurizer
from microtome.operators.steps import Columns, Images, Step
from microtome.sources.documents import Document, Folder

MAX_MODELS = 1000


class ElasticNetParams(NamedTuple):
    """Elastic-net hyperparameters. The defaults are the midpoint of the search space."""

    max_iter: int = 10
    reg_param: float = math.exp(-1)
    elastic_net_param: float = math.exp(-2)


def fit(train_df: DataFrame, params: ElasticNetParams) -> LogisticRegressionModel:
    """Fit on ``features`` vectors and ``label``; the penalty applies to standardised features."""
    return LogisticRegression(
        family="binomial",
        maxIter=params.max_iter,
        regParam=params.reg_param,
        elasticNetParam=params.elastic_net_param,
    ).fit(train_df)


class Classifier(NamedTuple):
    """Fitted model weights as plain numbers, for scoring in SQL or during network inference.

    Also records the size and zoom level of the training patches.
    """

    intercept: float
    coefficients: list[float]
    parameters: dict | None = None
    patch_size: int = PATCH
    zoom_level: int = 0

    @property
    def scale(self) -> Scale:
        return Scale(self.patch_size, self.zoom_level)

    @classmethod
    def from_model(
        cls, model: LogisticRegressionModel, scale: Scale = Scale()
    ) -> "Classifier":
        params = ElasticNetParams(
            model.getMaxIter(), model.getRegParam(), model.getElasticNetParam()
        )
        return cls(
            model.intercept,
            model.coefficients.toArray().tolist(),
            params._asdict(),
            *scale,
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Classifier":
        """Load the latest model saved to the folder by ``save`` or by Spark ML."""
        if Folder(spark, folder).has("metadata"):
            return cls.from_model(LogisticRegressionModel.load(folder))
        saved_fields = Document(spark, folder).read()
        if saved_fields is None:
            raise FileNotFoundError(f"no model at {folder}")
        return cls(**saved_fields)

    def save(self, spark: SparkSession, folder: str) -> str:
        """Save the model as the latest version, verify that it round-trips, and return the folder."""
        Document(spark, folder).write(self._asdict())
        if self.load(spark, folder) != self:
            raise RuntimeError(
                f"{folder} does not give back the model that was saved there"
            )
        return folder

    def margin(self, features_column: str = "features") -> Column:
        """Return the margin for a feature array column; a positive margin predicts tumour."""
        return self.intercept + dot(features_column, self.coefficients)


def load_classifiers(models: DataFrame) -> dict[str, Classifier]:
    """Load all classifiers from a table of saved models, keyed by name."""
    rows = models.orderBy("model_name").take(MAX_MODELS + 1)
    if len(rows) > MAX_MODELS:
        raise ValueError(f"choose at most {MAX_MODELS} models at a time")
    return {row.model_name: Classifier(row.intercept, row.coefficients) for row in rows}


def load_classifier(models: DataFrame, name: str) -> Classifier:
    """Load one classifier by name from a table of saved models."""
    classifiers = load_classifiers(models.filter(F.col("model_name") == name))
    if name not in classifiers:
        raise LookupError(f"there is no model named {name}")
    return classifiers[name]


def margin_step(network: Network, classifier: Classifier) -> Step:
    """Build a step that adds ``margin``. Features are computed and consumed within the task."""
    intercept = classifier.intercept
    coefficients = np.array(classifier.coefficients)
    if len(coefficients) != count_features(network, classifier.patch_size):
        raise ValueError(
            "the classifier was trained on the features of another network"
        )

    def init_scorer() -> Callable[[Images], Columns]:
        featurize = load_featurizer(network)
        # Sum row by row so that a patch's margin does not depend on its position in the batch.
        return lambda images: {
            "margin": intercept + (featurize(images) * coefficients).sum(axis=1)
        }

    return Step("margin double", init_scorer)


def with_prediction(scored_df: DataFrame) -> DataFrame:
    """Replace ``margin`` with the tumour probability ``p`` and the 0/1 ``prediction``."""
    prediction_columns = {
        "p": sigmoid("margin").cast("float"),
        "prediction": (F.col("margin") > 0).cast("int"),
    }
    return scored_df.withColumns(prediction_columns).drop("margin")
