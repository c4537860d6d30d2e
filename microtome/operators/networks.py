"""Feature extraction networks. Weights are broadcast once, and each task loads the network once."""

import itertools
from collections.abc import Callable
from typing import Protocol

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession

from microtome.functions.batches import to_blobs, to_lists, to_matrix
from microtome.functions.geometry import PATCH
from microtome.functions.pixels import normalize
from microtome.operators.steps import Columns, Images, Step
from microtome.sources.files import open_file

MAX_WEIGHT_BYTES = 1 << 30

ForwardFunc = Callable[[np.ndarray], np.ndarray]


class Network(Protocol):
    """Interface for models that extract features from whole patches."""

    def load(self) -> ForwardFunc:
        """Return the forward function for uint8 patches of shape (n, height, width, 3). Runs in a task."""


class FilterBank:
    """A single convolutional layer with softplus activation, built from a table of square RGB filters."""

    MAX_FILTERS = 4096

    def __init__(self, filters: DataFrame, side: int = 75, stride: int = 32):
        layer = filters.orderBy("filter_no").limit(self.MAX_FILTERS + 1).toArrow()
        if not 0 < len(layer) <= self.MAX_FILTERS:
            raise ValueError(f"a filter bank has 1 to {self.MAX_FILTERS} filters")
        weights = to_matrix(layer["weights"]).reshape(len(layer), side, side * 3)
        # Normalizing bytes to [-1, 1] is linear, so it is applied to the sums instead of the pixels.
        offsets = layer["bias"].to_numpy() - weights.sum(axis=(1, 2))
        weights_by_row = weights.swapaxes(0, 1).astype(np.float32, order="C")
        self._weights = filters.sparkSession.sparkContext.broadcast(
            (weights_by_row, offsets)
        )
        self._stride = stride

    def load(self) -> ForwardFunc:
        weights_by_row, offsets = self._weights.value
        side = len(weights_by_row)
        stride = self._stride
        filter_rows = weights_by_row.swapaxes(1, 2)[:, None]

        def convolve(patch: np.ndarray) -> np.ndarray:
            # The receptive fields overlap. Taken row by row they are strided views that BLAS can
            # multiply directly, which is several times faster than copying them out.
            values = patch.reshape(len(patch), -1).astype(np.float32)
            receptive_fields = sliding_window_view(values, (side, side * 3))[
                ::stride, :: stride * 3
            ]
            row_sums = receptive_fields.transpose(2, 1, 0, 3) @ filter_rows
            return (
                row_sums.sum(axis=0, dtype=np.float64).swapaxes(0, 1) / 127.5 + offsets
            )

        return lambda patches: np.logaddexp(
            0, np.stack([convolve(patch) for patch in patches])
        )


class OnnxNetwork:
    """An image model loaded from an ONNX file, such as a pretrained network without its top layer.

    The model must accept floats in [-1, 1], channels-first or channels-last. Executors need
    ``onnxruntime``.
    """

    def __init__(
        self, spark: SparkSession, location: str, providers: list[str] | None = None
    ):
        with open_file(location) as file:
            if file.size() > MAX_WEIGHT_BYTES:
                raise ValueError(f"{location} is larger than {MAX_WEIGHT_BYTES} bytes")
            self._model = spark.sparkContext.broadcast(file.read())
        self._providers = providers or ["CPUExecutionProvider"]
        self._threads = int(spark.conf.get("spark.task.cpus", "1"))

    def load(self) -> ForwardFunc:
        import onnxruntime

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = self._threads
        session = onnxruntime.InferenceSession(
            self._model.value, options, self._providers
        )
        (model_input,) = session.get_inputs()
        axes = (0, 3, 1, 2) if model_input.shape[1] == 3 else (0, 1, 2, 3)

        def forward(patches: np.ndarray) -> np.ndarray:
            values = normalize(np.ascontiguousarray(patches.transpose(axes)))
            batches = values[:, None] if model_input.shape[0] == 1 else [values]
            return np.concatenate(
                [session.run(None, {model_input.name: batch})[0] for batch in batches]
            )

        return forward


def load_featurizer(network: Network) -> Callable[[Images], np.ndarray]:
    """Return a function that maps each patch to a flat float vector. Used by training and scoring."""
    forward = network.load()
    return (
        lambda images: forward(np.stack(images))
        .reshape(len(images), -1)
        .astype(np.float32)
    )


def count_features(network: Network, patch_size: int = PATCH) -> int:
    """Return the number of features the network produces per patch."""
    return load_featurizer(network)(
        [np.zeros((patch_size, patch_size, 3), np.uint8)]
    ).size


def make_feature_step(network: Network) -> Step:
    """Build a step that adds ``features``. Patches may differ in size if the network allows it."""

    def setup() -> Callable[[Images], Columns]:
        featurize = load_featurizer(network)

        def extract_features(images: Images) -> Columns:
            feature_batches = [
                featurize(list(same_shape))
                for _, same_shape in itertools.groupby(images, np.shape)
            ]
            return {
                "features": pa.concat_arrays(
                    [to_lists(batch) for batch in feature_batches]
                )
            }

        return extract_features

    return Step("features array<float>", setup)


def make_packed_feature_step(network: Network) -> Step:
    """Build a step that adds ``features`` as packed little-endian floats, plus their count, min and max.

    Spark serializes and stores arrays element by element. With a hundred thousand features per
    patch, that is many times slower than copying a single binary value.
    """

    def setup() -> Callable[[Images], Columns]:
        featurize = load_featurizer(network)
        return lambda images: _pack_features(featurize(images))

    return Step(
        "n_features int, feature_min float, feature_max float, features binary", setup
    )


def _pack_features(features: np.ndarray) -> Columns:
    return {
        "n_features": [features.shape[1]] * len(features),
        "feature_min": features.min(axis=1),
        "feature_max": features.max(axis=1),
        "features": to_blobs(np.ascontiguousarray(features, "<f4").view(np.uint8)),
    }
