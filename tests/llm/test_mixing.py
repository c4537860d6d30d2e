"""Tests that Poisson resampling reaches the target weights regardless of input partitioning."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from microtome.llm.mixing import mix_sources, build_mixing_plan, poisson_quantiles


@pytest.fixture
def docs(spark):
    """Return a corpus with sources of 1,000, 4,000 and 16,000 documents, each of size 10."""
    source = "CASE WHEN id < 1000 THEN NULL WHEN id < 5000 THEN 'books' ELSE 'web' END AS source"
    return spark.range(21_000).selectExpr(
        "id AS doc_id", "repeat('x', 9) AS text", source
    )


@pytest.mark.parametrize("rate", [1e-9, 0.3, 1, 7.5, 800, 250_000])
def test_quantiles_invert_poisson_cdf(rate):
    draws = np.append(np.random.default_rng(0).random(200), [1e-9, 1 - 1e-7])
    log_pmf = [
        k * math.log(rate) - rate - math.lgamma(k + 1)
        for k in range(int(2 * rate) + 60)
    ]
    expected = np.searchsorted(np.cumsum(np.exp(log_pmf)), draws, "right")
    assert np.array_equal(poisson_quantiles(draws, rate), expected)


def test_temperature_upsamples_small_sources(docs):
    plan = {
        row.source: row
        for row in build_mixing_plan(docs, temperature=2, epochs=3).collect()
    }
    expected_shares = {None: 1 / 7, "books": 2 / 7, "web": 4 / 7}
    assert {name: row.target_share for name, row in plan.items()} == pytest.approx(
        expected_shares
    )
    assert {name: row.rate for name, row in plan.items()} == {
        None: 9,
        "books": 4.5,
        "web": 2.25,
    }


def test_mixture_has_target_weights_and_poisson_counts(docs):
    mixture = mix_sources(docs, {None: 1, "web": 2, "absent": 9}).toPandas()
    source_counts = Counter(mixture.source)
    assert source_counts == pytest.approx({None: 7000, "web": 14_000}, rel=0.04)
    copy_counts = np.bincount(mixture.doc_id, minlength=21_000)[5000:]
    assert copy_counts.var() == pytest.approx(14 / 16, rel=0.05)
    assert (copy_counts == 0).mean() == pytest.approx(math.exp(-14 / 16), abs=0.015)
    for chunk in np.array_split((mixture.source == "web").to_numpy(), 10):
        assert chunk.mean() == pytest.approx(2 / 3, abs=0.05)
    assert (np.diff(mixture.doc_id) == 0).sum() < 15


def test_output_depends_on_seed_but_not_partitioning(docs):
    def collect_mixed_ids(df, **options):
        return mix_sources(df, **options).toArrow()["doc_id"].to_pylist()

    assert (
        collect_mixed_ids(docs)
        == collect_mixed_ids(docs.repartition(13))
        != collect_mixed_ids(docs, seed=1)
    )


def test_upsampled_tiny_source_is_balanced_across_partitions(docs):
    relabelled = docs.withColumn("source", F.expr("IF(doc_id = 0, 'tiny', source)"))
    mixture = (
        mix_sources(relabelled, {"tiny": 1})
        .withColumn("task", F.spark_partition_id())
        .toPandas()
    )
    assert len(mixture) == pytest.approx(21_000, rel=0.03)
    assert sorted(mixture["copy"]) == list(range(len(mixture)))
    assert (
        mixture.task.value_counts().max() < 1.3 * len(mixture) / mixture.task.nunique()
    )


@pytest.mark.parametrize(
    "hot_id, hot_text", [("-1", "'equal'"), ("NULL", "string(id + 10000)")]
)
def test_hot_key_does_not_skew_weights_or_partitions(spark, hot_id, hot_text):
    df = spark.range(30_000).selectExpr(
        f"IF(id % 3 = 0, {hot_id}, id) AS doc_id",
        f"IF(id % 3 = 0, {hot_text}, 'other') AS text",
        "IF(id % 3 = 2, 'books', 'web') AS source",
    )
    mixed_df = mix_sources(df, {"books": 1, "web": 1})
    mixture = mixed_df.withColumn("task", F.spark_partition_id()).toPandas()
    assert Counter(mixture.source) == pytest.approx(
        {"books": 15_000, "web": 15_000}, rel=0.03
    )
    assert (
        mixture.task.value_counts().max() < 1.2 * len(mixture) / mixture.task.nunique()
    )
    for chunk in np.array_split((mixture.text != "other").to_numpy(), 10):
        assert chunk.mean() == pytest.approx(1 / 4, abs=0.04)
    remixed_df = mix_sources(df.repartition(13), {"books": 1, "web": 1})
    assert remixed_df.toPandas().equals(mixture.drop(columns="task"))


def test_weights_may_be_zero_but_not_negative(docs):
    assert mix_sources(docs, {}).isEmpty()
    with pytest.raises(ValueError, match="not negative"):
        mix_sources(docs, {"web": -1})
