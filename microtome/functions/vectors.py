"""Column expressions for feature vectors."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_MAX_UNROLLED_TERMS = 64


def is_finite(value: Column) -> Column:
    """Check that a value is not NaN or infinite. Relies on Spark ordering NaN above all numbers."""
    return F.abs(value) < float("inf")


def all_finite(array: str) -> Column:
    """Check that a non-empty array contains no null, NaN or infinity. Never returns null."""
    # array_contains returns null if there is no match and the array has a null element.
    no_missing_values = ~F.array_contains(array, F.lit(float("nan")).cast("float"))
    is_bounded = is_finite(F.array_min(array)) & is_finite(F.array_max(array))
    return F.coalesce(no_missing_values & is_bounded, F.lit(False))


def double_array(values: Sequence[float]) -> Column:
    """Build a constant double array, sending all values to the JVM in a single call."""
    return F.split(F.lit(",".join(repr(float(v)) for v in values)), ",").cast(
        "array<double>"
    )


def dot(array: str, weights: Sequence[float]) -> Column:
    """Compute the dot product with constant weights in double precision.

    The leading terms are unrolled so that Spark generates code for them. The remaining terms use a
    higher-order function, which keeps the plan size constant. It also excludes the expression from
    whole-stage codegen, which would otherwise produce a method too large for the JIT.
    """
    unrolled_terms = [
        f"get(`{array}`, {k}) * {float(w)!r}D"
        for k, w in enumerate(weights[:_MAX_UNROLLED_TERMS])
        if w
    ]
    tails = (
        F.slice(operand, _MAX_UNROLLED_TERMS + 1, len(weights))
        for operand in (array, double_array(weights))
    )
    products = F.zip_with(*tails, lambda value, weight: value * weight)
    tail_sum = F.aggregate(products, F.lit(0.0), lambda acc, product: acc + product)
    return F.expr(" + ".join(["0D", *unrolled_terms])) + tail_sum


def distance(array: str, other: Column) -> Column:
    """Compute the Euclidean distance between two arrays."""
    diffs = F.zip_with(array, other, lambda a, b: a - b)
    return F.sqrt(F.aggregate(diffs, F.lit(0.0), lambda acc, diff: acc + diff * diff))


def sigmoid(margin: Column | str) -> Column:
    """Convert a logistic margin (logit) to a probability."""
    return 1 / (1 + F.exp(F.negative(margin)))


def softplus(value: Column) -> Column:
    """Compute ln(1 + exp(value)) without overflow."""
    return F.greatest(value, F.lit(0.0)) + F.log1p(F.exp(-F.abs(value)))
