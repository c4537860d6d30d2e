"""Tests for column expression edge cases and job documentation."""

import inspect
import math
from datetime import date
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from microtome import cli
from microtome.functions.geometry import ceil_div, floor_div
from microtome.functions.names import slide_id
from microtome.functions.times import utc_date, utc_week
from microtome.functions.vectors import all_finite, dot, sigmoid, softplus
from microtome.sources.rows import create_small_df
from tests.support.labs import INF, INT_MAX, INT_MIN, NAN, at


def evaluate(spark, expression, data_type, values):
    df = create_small_df(spark, [{"x": value} for value in values], f"x {data_type}")
    return [result for (result,) in df.select(expression).collect()]


def test_division_of_negative_and_extreme_coordinates(spark):
    values = [INT_MIN, -300, -299, -1, 0, 298, 299, INT_MAX]
    assert evaluate(spark, floor_div("x", 299), "int", values) == [
        x // 299 for x in values
    ]
    assert evaluate(spark, ceil_div("x", 299), "int", values) == [
        -(-x // 299) for x in values
    ]


def test_slide_id_strips_only_last_extension(spark):
    cases = {"Motif_1.TIF": "motif_1", "a.tif.tif": "a.tif", ".tif": "", "a.tiff": None}
    assert evaluate(spark, slide_id("x"), "string", cases) == list(cases.values())


def test_date_and_week_truncation_use_utc(spark, as_if_large):
    timestamps = [at(0, 0, -1), at(0), at(7, 0, -1)]
    days = [date(2024, 3, 3), date(2024, 3, 4), date(2024, 3, 10)]
    mondays = [date(2024, 2, 26), date(2024, 3, 4), date(2024, 3, 4)]
    assert evaluate(spark, utc_date("x"), "timestamp", timestamps) == days
    assert evaluate(spark, utc_week("x"), "timestamp", timestamps) == mondays


def test_all_finite_rejects_null_empty_and_non_finite_arrays(spark):
    arrays = [
        [0.0, -3e38],
        None,
        [],
        *[[1.0, invalid] for invalid in (None, NAN, INF, -INF)],
    ]
    assert (
        evaluate(spark, all_finite("x"), "array<float>", arrays) == [True] + [False] * 6
    )


@pytest.mark.parametrize("width", [1, 64, 65, 5000])
def test_dot_product_supports_any_vector_length(spark, width):
    weights, *arrays = np.random.default_rng(0).normal(size=(4, width))
    products = evaluate(spark, dot("x", weights), "array<double>", arrays)
    assert products == pytest.approx(arrays @ weights, rel=1e-10)


def test_extreme_margins_do_not_overflow(spark):
    margins = [-1e9, 0.0, 1e9]
    assert evaluate(spark, sigmoid("x"), "double", margins) == [0, 0.5, 1]
    assert evaluate(spark, softplus(F.col("x")), "double", margins) == [
        0,
        math.log(2),
        1e9,
    ]


def test_every_job_is_documented_in_cli_help_and_readme():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    usage = cli.build_parser(cli.get_jobs()).format_help()
    for name, job in cli.get_jobs().items():
        summary = inspect.getdoc(job).splitlines()[0].replace("``", "`")
        assert f"| `{name}` | {summary} |" in readme and name in usage
