"""Compare feature extraction networks with reference implementations."""

import numpy as np
import pytest

from microtome.operators import networks
from microtome.operators.features import as_arrays, as_vectors
from microtome.operators.networks import FilterBank, OnnxNetwork, load_featurizer
from microtome.plans import features, scoring, training
from microtome.sources.rows import create_small_df
from microtome.sources.table import Table
from tests.support.onnx_files import build_onnx_model

PATCHES = np.random.default_rng(0).integers(0, 256, (3, 299, 299, 3), np.uint8)
CHANNELS_FIRST = "Transpose", [], {"perm": [0, 3, 1, 2]}
CHANNELS_LAST = "Transpose", [], {"perm": [0, 2, 3, 1]}


@pytest.mark.parametrize("side, stride", [(75, 32), (5, 98), (299, 1)])
def test_filter_bank_matches_reference_convolution(spark, side, stride):
    weights = (
        np.random.default_rng(1)
        .normal(0, 0.5 / side, (2, side, side, 3))
        .astype(np.float32)
    )
    rows = [{"filter_no": -k, "bias": k, "weights": weights[k].ravel()} for k in (0, 1)]
    filters = create_small_df(
        spark, rows, "filter_no bigint, bias float, weights array<float>"
    )
    offsets = range(0, 300 - side, stride)
    responses = [
        [k + (patch[y:, x:][:side, :side] * weights[k]).sum() for k in (1, 0)]
        for patch in PATCHES / 127.5 - 1
        for y in offsets
        for x in offsets
    ]
    featurize = load_featurizer(FilterBank(filters, side, stride))
    assert np.allclose(
        featurize(PATCHES), np.log1p(np.exp(responses)).reshape(3, -1), rtol=1e-5
    )
    assert np.array_equal(featurize(PATCHES)[2], featurize(PATCHES[2:])[0])


@pytest.mark.parametrize(
    "shape", [["n", 3, 299, 299], ["n", 299, 299, 3], [1, 3, 299, 299]]
)
def test_onnx_network_matches_reference_features(spark, odd, tmp_path, shape):
    weights, bias = odd.filters
    kernels = weights.reshape(4, 75, 75, 3).transpose(0, 3, 1, 2)
    layers = [
        ("Conv", [kernels, bias], {"strides": [32, 32]}),
        ("Softplus", [], {}),
        CHANNELS_LAST,
    ]
    path = tmp_path / "net.onnx"
    path.write_bytes(
        build_onnx_model(shape, layers if shape[1] == 3 else [CHANNELS_FIRST, *layers])
    )
    actual = load_featurizer(OnnxNetwork(spark, str(path)))(PATCHES)
    assert np.allclose(actual, [odd.network(patch) for patch in PATCHES], rtol=1e-4)


def test_wide_network_uses_all_features_for_storage_training_and_scoring(
    spark, odd, tmp_path
):
    conv_weights = np.random.default_rng(2).normal(size=(2048, 3))
    layers = [
        ("AveragePool", [], {"kernel_shape": [75, 75], "strides": [32, 32]}),
        ("Conv", [conv_weights[:, :, None, None]], {}),
        ("Relu", [], {}),
        CHANNELS_LAST,
    ]
    (tmp_path / "net.onnx").write_bytes(build_onnx_model(["n", 3, 299, 299], layers))
    network = OnnxNetwork(spark, f"{tmp_path}/net.onnx")
    feature_stats = features.pretrained_network_features(
        spark, odd.folder, network, tmp_path
    )
    n_points = len(odd.listed("*", "training"))
    assert [row.n_features for row in feature_stats.collect()] == [
        8 * 8 * 2048
    ] * n_points

    stored = as_arrays(as_vectors(Table(spark, tmp_path / "features").read()))
    for row in stored.toArrow().to_pandas().itertuples():
        patch = odd.patch(row.pid, row.x_center, row.y_center) / 127.5 - 1
        means = [
            patch[32 * a :, 32 * b :][:75, :75].mean(axis=(0, 1))
            for a, b in np.ndindex(8, 8)
        ]
        assert np.allclose(
            row.features, (means @ conv_weights.T).clip(min=0).ravel(), atol=1e-3
        )
        assert (row.feature_min, row.feature_max) == (
            row.features.min(),
            row.features.max(),
        )

    terms = training.classifier_fit(
        spark, odd.folder, tmp_path, f"{tmp_path}/features", 5, 0.01, 0
    )
    intercept, *weights = terms.toArrow().sort_by("term")["weight"].to_pylist()
    assert len(weights) == 131_072 and np.count_nonzero(weights) > 65_536
    scored = scoring.segment_scoring(
        spark, odd.folder, None, f"{tmp_path}/model", network=network
    )
    cells = scored.collect()
    images = [odd.patch(cell.pid, cell.x_center, cell.y_center) for cell in cells]
    margins = intercept + load_featurizer(network)(images) @ weights
    assert np.ptp(margins) > 1
    assert np.allclose(
        [cell.p for cell in cells], 1 / (1 + np.exp(-margins)), atol=1e-4
    )


def test_rejects_weights_too_large_to_broadcast(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(networks, "MAX_WEIGHT_BYTES", 10)
    (tmp_path / "net.onnx").write_bytes(bytes(11))
    with pytest.raises(ValueError, match="larger than"):
        OnnxNetwork(spark, f"{tmp_path}/net.onnx")
